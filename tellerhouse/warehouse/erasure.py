"""Erasure of former clients' personal data, which soft deletes would retain indefinitely."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tellerhouse.functions.columns import any_of, all_not_null
from tellerhouse.functions.temporal import moment
from tellerhouse.model import BLACKLIST, CLIENTS, WAREHOUSE_SCHEMAS
from tellerhouse.operators.scd2 import get_open_versions
from tellerhouse.operators.skew import join_summary, semi_join, anti_join
from tellerhouse.storage import discarding_intermediates, materialize
from tellerhouse.threads import run_concurrently
from tellerhouse.warehouse.store import Warehouse


def find_clients_due_for_erasure(
    clients: DataFrame, blacklist: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the ids of clients soft-deleted at or before ``cutoff``.

    Clients who ever held a blacklisted passport are excluded.
    """
    is_past_retention = col("deleted_flg") & (col("effective_from") <= moment(cutoff))
    due_df = (
        get_open_versions(clients)
        .filter(all_not_null("client_id"))
        .groupBy("client_id")
        .agg((count_if(is_past_retention) == count("*")).alias("due"))
        .filter("due")
    )
    blacklisted_df = semi_join(
        clients.filter(col("passport_num") != ""), blacklist, "passport_num"
    )
    return anti_join(due_df.select("client_id"), blacklisted_df, "client_id")


def anonymise_clients(clients: DataFrame, client_ids: DataFrame) -> DataFrame:
    """Null out the given clients' attributes and flag their rows as ``erased``.

    Client ids and validity periods are preserved.
    """
    flagged_df = join_summary(
        clients, client_ids.withColumn("erased", lit(True)), "client_id", "left"
    )
    masked_columns = {
        name: when(isnull("erased"), col(name)) for name in CLIENTS.attributes
    }
    return flagged_df.withColumns(masked_columns | {"erased": isnotnull("erased")})


def erase_clients(
    warehouse: Warehouse, cutoff: datetime, run_time: datetime
) -> DataFrame:
    """Anonymise eligible clients in the history and all older snapshots; return the new history.

    The new history is published first, with its watermark unchanged. If the job is interrupted
    while rewriting an older snapshot, that snapshot may be left empty; a rerun processes the rest.
    """
    if warehouse.base:
        raise ValueError("A base is never written to, so nothing can be erased from it")
    table = CLIENTS.history_table

    def anonymise_snapshot(folder: str) -> None:
        snapshot_df = warehouse.scan(table, WAREHOUSE_SCHEMAS[table], [folder])
        pii_df = snapshot_df.filter(
            any_of(isnotnull(name) for name in CLIENTS.attributes)
        )
        if not semi_join(pii_df, client_ids, "client_id").isEmpty():
            anonymised_df = materialize(
                anonymise_clients(snapshot_df, client_ids).drop("erased"), "scrubbed"
            )
            warehouse.write(anonymised_df, table, folder)

    with discarding_intermediates(warehouse.spark):
        run = warehouse.begin(run_time)
        client_ids = materialize(
            find_clients_due_for_erasure(run.read(table), run.read(BLACKLIST), cutoff),
            "due",
        )
        stored_df = run.store(table, anonymise_clients(run.read(table), client_ids))
        run.loaded(table, None)
        run.finish()
        older_folders = set(warehouse.folders(table, "run=*")) - {run.folder}
        run_concurrently(
            run.spark, [partial(anonymise_snapshot, folder) for folder in older_folders]
        )
    return stored_df
