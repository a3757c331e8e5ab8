"""DuckDB SQL equivalents of the warehouse load jobs.

The ``*_AFTER_DELIVERY`` statements apply the single delivery given by ``$delivery_no``. To check
multiple deliveries, apply them in sequence.
"""

from __future__ import annotations

from tellerhouse.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension
from tellerhouse.plans import staging_sql as staging
from tellerhouse.plans.staging_sql import (
    OPEN_END_SQL,
    INITIAL_WATERMARK_SQL,
    TERMINAL_COLUMNS_SQL,
    TRANSACTION_COLUMNS_SQL,
)

RUN_TIME = "TIMESTAMP '2024-03-03 06:00:00'"
SECOND = "INTERVAL 1 SECOND"


def format_period_end(history_sql: str, column: str = "effective_to") -> str:
    format_expr = f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"SELECT * REPLACE ({format_expr} AS {column}) FROM ({history_sql})"


def _changes_sql(
    dimension: Dimension,
    staged_sql: str,
    delete_condition: str,
    deleted_at: str,
    revive: bool = False,
) -> str:
    """Build SQL to diff staged rows against open versions, which SQL arguments may refer to as ``o``."""
    key = dimension.key
    new_columns, old_columns = (
        ", ".join(f"{alias}.{name}" for name in dimension.columns) for alias in "so"
    )
    return f"""
WITH staged AS ({staged_sql}), open_versions AS (
    SELECT *, count(*) OVER (PARTITION BY {key}) AS open_count
    FROM {dimension.history_table} WHERE effective_to = {OPEN_END_SQL} AND {key} IS NOT NULL
)
SELECT {new_columns}, update_dt AS changed_at, false AS deleted, open_count, effective_from AS started
FROM staged s LEFT JOIN open_versions o ON s.{key} = o.{key}
WHERE ({new_columns}) IS DISTINCT FROM ({old_columns}) OR ({revive} AND deleted_flg)
UNION ALL
SELECT {old_columns}, {deleted_at}, true, open_count, effective_from
FROM open_versions o WHERE NOT deleted_flg AND {delete_condition}
"""


def _merged(dimension: Dimension, changes_sql: str) -> str:
    key = dimension.key
    return f"""
WITH applied AS (
    FROM ({changes_sql}) WHERE coalesce(open_count, 0) < 2 AND coalesce(changed_at > started, true)
)
SELECT o.* REPLACE (coalesce(changed_at - {SECOND}, effective_to) AS effective_to)
FROM {dimension.history_table} o LEFT JOIN applied s ON s.{key} = o.{key} AND effective_to = {OPEN_END_SQL}
UNION ALL
SELECT {", ".join(dimension.columns)}, changed_at, {OPEN_END_SQL}, deleted FROM applied
"""


def incremental_changes_sql(dimension: Dimension) -> str:
    staged_sql = staging.staged_changes_sql(dimension, staging.watermark_sql(dimension))
    source_sql = f"SELECT {staging.cleaned_columns_sql(dimension)} FROM {dimension.source_table} src"
    return _changes_sql(
        dimension,
        f"FROM ({staged_sql}) WHERE reject_reason IS NULL",
        f"NOT EXISTS (FROM ({source_sql}) k WHERE k.{dimension.key} = o.{dimension.key})",
        f"""coalesce((SELECT max(update_dt) FROM staged),
                     greatest({RUN_TIME}, effective_from + {SECOND}))""",
    )


def _delivery_date_sql(feed: str) -> str:
    return f"""(SELECT file_dt FROM ({staging.DELIVERIES})
                WHERE feed = '{feed}' AND delivery_no = $delivery_no)"""


ACCOUNTS_AFTER_INCREMENT = _merged(ACCOUNTS, incremental_changes_sql(ACCOUNTS))
CARDS_AFTER_INCREMENT = _merged(CARDS, incremental_changes_sql(CARDS))
CLIENTS_AFTER_INCREMENT = _merged(CLIENTS, incremental_changes_sql(CLIENTS))

MERGED_ACCOUNTS = format_period_end(ACCOUNTS_AFTER_INCREMENT)
MERGED_CARDS = format_period_end(CARDS_AFTER_INCREMENT)
MERGED_CLIENTS = format_period_end(CLIENTS_AFTER_INCREMENT)

INITIAL_CLIENT_VERSIONS = f"""
SELECT * EXCLUDE (update_dt, reject_reason), update_dt AS effective_from,
       '2999-12-31 00:00:00' AS effective_to, false AS deleted_flg
FROM ({staging.staged_changes_sql(CLIENTS, INITIAL_WATERMARK_SQL)}) WHERE reject_reason IS NULL
"""

_SOURCE_CARDS = (
    f"SELECT DISTINCT {staging.cleaned_columns_sql(CARDS)} FROM src_cards src"
)

_RESYNC_CHANGES = _changes_sql(
    CARDS,
    f"""SELECT *, {RUN_TIME} AS update_dt FROM ({_SOURCE_CARDS})
        QUALIFY count(*) OVER (PARTITION BY card_num) = 1
            AND length(card_num) BETWEEN 1 AND 30 AND coalesce(length(account_num), 0) <= 50""",
    f"""length(card_num) BETWEEN 1 AND 30
        AND NOT EXISTS (FROM ({_SOURCE_CARDS}) k WHERE k.card_num = o.card_num)""",
    RUN_TIME,
    revive=True,
)

RESYNCED_CARDS = format_period_end(_merged(CARDS, _RESYNC_CHANGES))

REPAIRED_ACCOUNTS = format_period_end(f"""
WITH started AS (
    SELECT * REPLACE (coalesce(effective_from, {RUN_TIME}) AS effective_from)
    FROM dim_accounts_hist WHERE account_num IS NOT NULL
), chosen AS (
    SELECT *, [valid_to::TEXT, client, deleted_flg::TEXT] AS state FROM started
    QUALIFY row_number() OVER (
        PARTITION BY account_num, effective_from
        ORDER BY effective_to DESC, deleted_flg DESC, valid_to DESC, client DESC) = 1
), changed AS (
    FROM chosen
    QUALIFY lag(state) OVER (PARTITION BY account_num ORDER BY effective_from)
        IS DISTINCT FROM state
)
SELECT account_num, valid_to, client, effective_from,
       coalesce(lead(effective_from) OVER (PARTITION BY account_num ORDER BY effective_from)
                    - {SECOND}, {OPEN_END_SQL}) AS effective_to,
       deleted_flg
FROM changed
""")

ERASED_CLIENTS = format_period_end(f"""
WITH due AS (
    SELECT client_id FROM dim_clients_hist WHERE effective_to = {OPEN_END_SQL}
    GROUP BY client_id
    HAVING bool_and(coalesce(deleted_flg AND effective_from <= {RUN_TIME} - INTERVAL 1 YEAR, false))
    EXCEPT
    SELECT client_id FROM dim_clients_hist JOIN fact_passport_blacklist USING (passport_num)
    WHERE passport_num <> ''
)
SELECT * REPLACE ({", ".join(f"if(erased, NULL, {name}) AS {name}" for name in CLIENTS.attributes)})
FROM (SELECT *, EXISTS (FROM due WHERE due.client_id = h.client_id) AS erased
      FROM dim_clients_hist h)
""")

_SNAPSHOT = f"FROM ({staging.STAGED_TERMINALS}) k WHERE file_dt = {_delivery_date_sql('terminals')}"

_SNAPSHOT_CHANGES = _changes_sql(
    TERMINALS,
    f"""SELECT DISTINCT {TERMINAL_COLUMNS_SQL}, file_dt::TIMESTAMP AS update_dt
        {_SNAPSHOT} AND reject_reason IS NULL""",
    f"""{_delivery_date_sql("terminals")} IS NOT NULL
        AND NOT EXISTS ({_SNAPSHOT} AND reject_reason = 'unreadable')
        AND NOT EXISTS ({_SNAPSHOT} AND k.terminal_id = o.terminal_id)""",
    f"{_delivery_date_sql('terminals')}::TIMESTAMP",
)

TERMINALS_AFTER_DELIVERY = _merged(TERMINALS, _SNAPSHOT_CHANGES)

TRANSACTIONS_AFTER_DELIVERY = f"""
FROM fact_transactions
UNION ALL
SELECT {TRANSACTION_COLUMNS_SQL} FROM ({staging.ACCEPTED_TRANSACTIONS})
WHERE file_dt = {_delivery_date_sql("transactions")}
"""

BLACKLIST_AFTER_DELIVERY = f"""
FROM fact_passport_blacklist
UNION ALL
SELECT passport_num, entry_dt FROM ({staging.STAGED_BLACKLIST}) s
WHERE file_dt = {_delivery_date_sql("passport_blacklist")} AND reject_reason IS NULL
  AND (entry_dt IS NULL
       OR NOT EXISTS (FROM fact_passport_blacklist b WHERE b.passport_num = s.passport_num))
"""

REPORT_DAY_OF_DELIVERY = f"""
SELECT coalesce(max(trans_date), (SELECT max(trans_date) FROM fact_transactions))::DATE
FROM ({staging.ACCEPTED_TRANSACTIONS}) WHERE file_dt = {_delivery_date_sql("transactions")}
"""

LOADED_TRANSACTIONS = f"""
SELECT *, NULL::DATE AS file_dt FROM fact_transactions
UNION ALL
SELECT {TRANSACTION_COLUMNS_SQL}, file_dt FROM ({staging.ACCEPTED_TRANSACTIONS})
"""

UPSERTED_TRANSACTIONS = f"""
WITH sent AS (
    SELECT {TRANSACTION_COLUMNS_SQL} FROM ({staging.ACCEPTED_TRANSACTIONS})
    QUALIFY trans_id IS NULL OR row_number() OVER (
        PARTITION BY trans_id ORDER BY file_dt DESC, file_path DESC, line_no DESC) = 1
)
SELECT *, if(EXISTS (FROM fact_transactions t WHERE t.trans_id = s.trans_id),
             'replaced', 'inserted') AS outcome
FROM sent s
UNION ALL
SELECT *, 'kept' FROM fact_transactions t ANTI JOIN sent USING (trans_id)
"""

DEDUPLICATED_TRANSACTIONS = f"""
WITH counted AS (SELECT *, count(*) AS n FROM fact_transactions GROUP BY ALL)
SELECT {TRANSACTION_COLUMNS_SQL}, sum(n) OVER (PARTITION BY trans_id)::BIGINT AS copies,
       count(*) OVER (PARTITION BY trans_id) AS variants
FROM counted WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY trans_date DESC, card_num DESC,
                           oper_type DESC, amt DESC, oper_result DESC, terminal DESC) = 1
UNION ALL
SELECT *, 1 FROM counted WHERE trans_id IS NULL
"""
