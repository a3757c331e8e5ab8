"""Tests for query plan properties that affect cluster scalability but not query results."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from tellerhouse import storage
from tellerhouse.fraud import rules
from tellerhouse.fraud.enrich import enrich_transactions
from tellerhouse.fraud.report import filter_with_lookback
from tellerhouse.functions.temporal import HOUR, SECOND, moment
from tellerhouse.model import CLIENTS, TRANSACTIONS
from tellerhouse.operators.skew import HOT_KEY_ROWS_SETTING, join_summary
from tellerhouse.plans import analytics, fraud, histories
from tellerhouse.plans.bank import Bank
from tellerhouse.quality.links import audit_links, uses_after_deletion
from tellerhouse.sources.changes import filter_changed_since
from tellerhouse.threads import run_concurrently
from tellerhouse.warehouse.store import Warehouse
from tests.support.plans import physical_plan


@pytest.fixture
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "job",
    [
        fraud.transactions_enrich,
        fraud.fraud_expired_passport,
        fraud.fraud_blacklisted_passport,
        fraud.fraud_rule_precision,
        histories.card_holder_timeline,
        analytics.account_daily_turnover,
        analytics.card_velocity,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_avoid_python_udfs_cartesian_joins_and_forced_broadcasts(
    uncoalesced, sample, job
):
    plan = physical_plan(job(uncoalesced, sample.folder))
    assert not re.search("Python|Arrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "job", [fraud.fraud_expired_passport, fraud.fraud_blacklisted_passport]
)
def test_card_join_keeps_only_fraud_candidates(uncoalesced, sample, job):
    plan = physical_plan(job(uncoalesced, sample.folder))
    assert "LeftOuter" not in plan
    assert not re.search(r"hashpartitioning\((account_num|client)", plan)


@pytest.mark.parametrize("audit", [audit_links, uses_after_deletion])
def test_link_audits_shuffle_facts_only_on_salted_keys(uncoalesced, sample, audit):
    uncoalesced.conf.set(HOT_KEY_ROWS_SETTING, "40")
    bank = Bank(uncoalesced, sample.folder)
    plan = physical_plan(audit(bank.transactions, bank.histories))
    join_keys = re.findall(r"Left keys \[\d+\]: \[(\w+)#(.*)", plan)
    assert sorted(first_key for first_key, _ in join_keys) == ["card_num", "terminal"]
    assert all("_lot" in other_keys for _, other_keys in join_keys)


def test_enrichment_shuffles_twice_and_splits_hot_card_across_partitions(
    uncoalesced, sample
):
    bank = Bank(uncoalesced, sample.folder)
    hot_card = bank.transactions.dropna().first()["card_num"]
    key = when(col("id") % 3 == 0, hot_card).when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    trans_date = moment(datetime(2024, 2, 1)).alias("trans_date")
    facts_df = uncoalesced.range(0, 90_000, 1, 64).select(
        key.alias("card_num"), trans_date
    )
    enriched_df = enrich_transactions(
        facts_df.withColumn("terminal", col("card_num")), bank.histories
    )
    shuffle_keys = re.findall(
        r"hashpartitioning\((?!_key)(\w+)", physical_plan(enriched_df)
    )
    assert sorted(shuffle_keys) == ["card_num", "terminal"]
    partitions_df = enriched_df.select("card_num", spark_partition_id().alias("task"))
    max_rows = (
        partitions_df.groupBy("card_num", "task").count().agg(F.max("count")).first()[0]
    )
    assert max_rows < 30_000 / 2


@pytest.mark.parametrize("seconds_apart", [10, 0], ids=["busy card", "flood of copies"])
def test_withdrawal_sequences_split_hot_card_across_partitions(
    uncoalesced, seconds_apart
):
    row_id, is_hot = col("id"), col("id") % 3 == 0
    withdrawals_df = uncoalesced.range(0, 240_000, 1, 16).select(
        when(is_hot, "hot").otherwise(row_id.cast("string")).alias("card_num"),
        (moment(datetime(2024, 2, 1, 1)) + lit(SECOND) * row_id * seconds_apart).alias(
            "trans_date"
        ),
        *[
            lit("WITHDRAW").alias(c)
            for c in ("trans_id", "oper_type", "oper_result", "terminal")
        ],
        lit(1).alias("amt"),
    )
    sequences_df = rules.build_withdrawal_sequences(withdrawals_df, 3, HOUR).filter(
        isnotnull("prev3_amt")
    )
    partition_sizes = [
        row[1] for row in sequences_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000 - 3
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_join_summary_supports_aqe_skew_join_optimization(uncoalesced):
    uncoalesced.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    uncoalesced.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    uncoalesced.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = uncoalesced.range(100_000).withColumn(
        "key", greatest("id", lit(50_000))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    totals_df = joined_df.groupBy("key").agg(
        F.sum(col("id") * col("count")).alias("total")
    )
    max_total_df = totals_df.agg(F.max("total"))
    max_total_df.collect()
    assert "skew=true" in physical_plan(max_total_df)


def test_watermark_filter_is_pushed_down_to_scan(spark, sample):
    changed_df = filter_changed_since(
        Bank(spark, sample.folder).source(CLIENTS), datetime(2024, 2, 28)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(update_dt", physical_plan(changed_df)
    )


def test_daily_report_prunes_facts_to_two_date_partitions(spark, sample, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create({TRANSACTIONS: Bank(spark, sample.folder).transactions})
    day = date(2024, 2, 20)
    plan = physical_plan(
        filter_with_lookback(warehouse.current().partitioned(TRANSACTIONS), day, day)
    )
    assert re.search(r"PartitionFilters: .*>= 2024-02-19.*<= 2024-02-20", plan)


def test_cluster_requires_configured_shared_folder():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert storage.new_temp_path(session, "x").startswith(
        "hdfs:///shared/tellerhouse/x-"
    )


def test_cleanup_removes_only_intermediates_created_inside_context(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlsplit(df.inputFiles()[0]).path)

    def write_intermediate() -> Path:
        return get_first_input_file(storage.materialize(spark.range(1), "test"))

    outside_path = write_intermediate()
    with storage.discarding_intermediates(spark):
        inside_paths = [
            write_intermediate(),
            *run_concurrently(spark, [write_intermediate]),
        ]
        assert all(path.exists() for path in inside_paths)
    assert outside_path.exists() and not any(path.exists() for path in inside_paths)


def test_run_concurrently_skips_pending_tasks_after_failure(spark):
    pending_task = Mock()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, pending_task], workers=1)
    pending_task.assert_not_called()
