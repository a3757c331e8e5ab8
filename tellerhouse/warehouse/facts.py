"""Operations on the transaction and blacklist fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tellerhouse.functions.temporal import cast_to_date
from tellerhouse.model import DAY_COLUMN, LONG, TRANSACTION_COLUMNS
from tellerhouse.operators.skew import join_summary, semi_join, anti_join
from tellerhouse.storage import materialize

_NON_KEY_COLUMNS = [name for name in TRANSACTION_COLUMNS if name != "trans_id"]


def write_by_day(
    transactions: DataFrame,
    path: str,
    mode: str = "errorifexists",
    in_time_order: bool = False,
) -> DataFrame:
    """Write transactions partitioned by day and return the stored rows.

    Set ``in_time_order`` to skip the shuffle when rows are roughly sorted by time. Otherwise they
    are rebalanced first, to avoid every task writing a small file to every partition. Skewed days
    are split across several tasks.
    """
    dated_df = transactions.withColumn(DAY_COLUMN, cast_to_date("trans_date"))
    output_df = dated_df if in_time_order else dated_df.hint("rebalance", DAY_COLUMN)
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode=mode, partitionBy=DAY_COLUMN)
    return (
        transactions.sparkSession.read.schema(dated_df.schema)
        .parquet(path)
        .drop(DAY_COLUMN)
    )


def unseen_entries(staged: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return staged entries whose passport is not yet blacklisted or whose ``entry_dt`` is null."""
    has_entry_date = isnotnull("entry_dt")
    return anti_join(staged.filter(has_entry_date), blacklist, "passport_num").union(
        staged.filter(~has_entry_date)
    )


def unseen_in_turn(
    staged: DataFrame, blacklist: DataFrame, order: Sequence[str] = ("file_dt",)
) -> DataFrame:
    """Apply ``unseen_entries`` to several batches as if loaded sequentially by ``order``."""
    sort_key = struct(*order)
    with_passport_df = staged.filter(isnotnull("passport_num"))
    first_seen_df = with_passport_df.groupBy("passport_num").agg(
        F.min(sort_key).alias("first_turn")
    )
    is_first = sort_key == coalesce("first_turn", sort_key)
    candidates_df = join_summary(staged, first_seen_df, "passport_num", "left")
    candidates_df = candidates_df.filter(is_first | isnull("entry_dt")).drop(
        "first_turn"
    )
    return unseen_entries(candidates_df, blacklist)


def upsert(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged transactions into ``target`` by id, recording the action in ``outcome``.

    The latest staged row per id, ordered by ``file_dt``, ``file_path`` and ``line_no``, is marked
    ``inserted`` if the id is new. Otherwise it replaces all target rows with that id and is marked
    ``replaced``. Remaining target rows are marked ``kept``. Null ids never match.
    """
    arrival_order = struct("file_dt", "file_path", "line_no")
    with_id_df = staged.filter(isnotnull("trans_id"))
    latest_df = with_id_df.groupBy("trans_id").agg(
        max_by(struct(*_NON_KEY_COLUMNS), arrival_order).alias("row")
    )
    matched_ids_df = (
        semi_join(target, with_id_df, "trans_id").select("trans_id").distinct()
    )
    matched_ids_df = materialize(matched_ids_df, "resent_ids")
    upserted_df = latest_df.join(
        matched_ids_df.withColumn("outcome", lit("replaced")), "trans_id", "left"
    ).select("trans_id", "row.*", coalesce("outcome", lit("inserted")).alias("outcome"))
    null_id_df = staged.filter(isnull("trans_id")).withColumn(
        "outcome", lit("inserted")
    )
    unchanged_df = anti_join(target, matched_ids_df, "trans_id").withColumn(
        "outcome", lit("kept")
    )
    return upserted_df.union(null_id_df.select(upserted_df.columns)).union(
        unchanged_df.select(upserted_df.columns)
    )


def deduplicate(transactions: DataFrame) -> DataFrame:
    """Return the latest row per id, with total (``copies``) and distinct (``variants``) row counts.

    Ties are broken by the greatest values in column order. Rows with a null id are deduplicated
    only if identical. Duplicate ids are found first, so only that small subset needs comparing.
    """
    duplicate_ids_df = (
        transactions.groupBy("trans_id").count().filter(col("count") > 1).drop("count")
    )
    duplicate_ids_df = materialize(duplicate_ids_df, "repeated_ids")
    unit_count = lit(1).cast(LONG)
    unique_df = join_summary(transactions, duplicate_ids_df, "trans_id", "left_anti")
    row_struct = struct(*_NON_KEY_COLUMNS)
    deduplicated_df = (
        join_summary(transactions, duplicate_ids_df, "trans_id", "left_semi")
        .groupBy(*TRANSACTION_COLUMNS)
        .count()
        .groupBy("trans_id", when(isnull("trans_id"), row_struct).alias("anonymous"))
        .agg(
            F.max(row_struct).alias("row"),
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
        )
        .select("trans_id", "row.*", "copies", "variants")
    )
    return deduplicated_df.union(
        unique_df.select(*TRANSACTION_COLUMNS, unit_count, unit_count)
    )
