"""DuckDB SQL equivalents of the individual daily run steps."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from tellerhouse.model import DATABASE_DIMENSIONS, Dimension
from tellerhouse.plans.fraud_sql import TRANSACTIONS_WITH_CITY, as_of_condition
from tellerhouse.plans.loading_sql import incremental_changes_sql
from tellerhouse.plans.staging_sql import (
    MANIFEST,
    OPEN_END_SQL,
    watermark_sql,
    trim_sql,
)


def _union_across_sources(build_query: Callable[[Dimension], str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{dimension.name}' AS dimension, * FROM ({build_query(dimension)})"
        for dimension in DATABASE_DIMENSIONS
    )


def _source_key_sql(dimension: Dimension) -> str:
    return f"{trim_sql(dimension.source_name(dimension.key))} AS entity_key"


def _changed_keys_sql(dimension: Dimension) -> str:
    return f"""
SELECT {_source_key_sql(dimension)},
       date_trunc('second', changed_at + INTERVAL 500 MILLISECOND) AS update_dt
FROM (SELECT *, coalesce(update_dt, create_dt) AS changed_at FROM {dimension.source_table})
WHERE changed_at > {watermark_sql(dimension)}
"""


def _live_keys_sql(dimension: Dimension) -> str:
    return f"""
SELECT DISTINCT {_source_key_sql(dimension)} FROM {dimension.source_table} WHERE entity_key IS NOT NULL
"""


def _planned_changes_sql(kind: str, dimension: Dimension) -> str:
    return f"""
SELECT {dimension.key} AS entity_key, max(changed_at) AS changed_at,
       CASE WHEN max(open_count) > 1 THEN 'several_open'
            WHEN max(changed_at <= started) THEN 'not_later' END AS skip_reason
FROM ({incremental_changes_sql(dimension)}) WHERE {kind} GROUP BY entity_key
"""


CHANGED_KEYS = _union_across_sources(_changed_keys_sql)
LIVE_KEYS = _union_across_sources(_live_keys_sql)
PLANNED_INSERTS = _union_across_sources(
    partial(_planned_changes_sql, "open_count IS NULL")
)
PLANNED_UPDATES = _union_across_sources(
    partial(_planned_changes_sql, "open_count IS NOT NULL AND NOT deleted")
)
PLANNED_DELETIONS = _union_across_sources(partial(_planned_changes_sql, "deleted"))

OPEN_CLIENT_VERSIONS = f"""
SELECT * EXCLUDE (effective_to) FROM dim_clients_hist WHERE effective_to = {OPEN_END_SQL}
"""

OLDEST_PENDING_FILES = (
    f"SELECT feed, file_dt, file_path FROM ({MANIFEST}) WHERE delivery_no = 1"
)

LATEST_DAY_WITH_LOOKBACK = """
FROM fact_transactions
WHERE trans_date + INTERVAL 1 HOUR >= (SELECT max(trans_date)::DATE FROM fact_transactions)
"""

TRANSACTIONS_WITH_CARD = f"""
SELECT t.*, account_num, deleted_flg
FROM fact_transactions t LEFT JOIN dim_cards_hist c ON c.card_num = t.card_num AND {as_of_condition("c")}
"""

PREVIOUS_TRANSACTIONS = f"""
SELECT trans_id, trans_date, card_num, terminal, terminal_city,
       lag(trans_date) OVER card AS prev_trans_date,
       lag(terminal_city) OVER card AS prev_terminal_city
FROM ({TRANSACTIONS_WITH_CITY}) WHERE trans_date IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id, terminal, terminal_city)
"""

_LAGS = ", ".join(
    f"lag({name}, {offset}) OVER card AS {prefix}_{name}"
    for offset, prefix in enumerate(["prev", "prev2", "prev3"], start=1)
    for name in ("trans_date", "oper_result", "amt")
)

PREVIOUS_WITHDRAWALS = f"""
SELECT card_num, trans_date, trans_id, oper_result, amt, terminal, {_LAGS}
FROM fact_transactions WHERE oper_type = 'WITHDRAW' AND trans_date IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id, oper_result, amt, terminal)
"""
