from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tellerhouse.llm.exchange import FAN_OUT_SETTING, KEYS_PER_SHARD_SETTING
from tellerhouse.llm.tables import BLOCK_BYTES_SETTING, BROADCAST_BYTES_SETTING


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale code paths: multi-hop exchanges, no broadcasts."""
    session = spark.newSession()
    settings = {
        BLOCK_BYTES_SETTING: "4000",
        KEYS_PER_SHARD_SETTING: "2500",
        FAN_OUT_SETTING: "4",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.shuffle.partitions": "3",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
