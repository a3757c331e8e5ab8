from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tellerhouse.operators.asof import LONG_HISTORY_SETTING
from tellerhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tellerhouse.session import build_session
from tests.support.banks import Scenario, write_tables
from tests.support.messy_bank import MessyBank


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Thousands of tiny jobs would otherwise spend much of their time rendering query plans.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "1",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale code paths on small data, in a DST time zone."""
    session = spark.newSession()
    settings = {
        HOT_KEY_ROWS_SETTING: "3",
        LONG_HISTORY_SETTING: "2",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Scenario:
    return Scenario(
        "sample", spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    )


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> Scenario:
    return Scenario("large", spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[tuple]]:
    return MessyBank(seed=1).tables()


@pytest.fixture(scope="session")
def messy(strained: SparkSession, messy_tables, tmp_path_factory) -> Scenario:
    return Scenario(
        "messy", strained, write_tables(tmp_path_factory.mktemp("messy"), messy_tables)
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory) -> Scenario:
    return Scenario("empty", spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session")
def scenarios(sample: Scenario, messy: Scenario, empty: Scenario) -> list[Scenario]:
    return [sample, messy, empty]
