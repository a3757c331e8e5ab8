"""DuckDB SQL for the final output of the streaming jobs that have no batch equivalent."""

from __future__ import annotations

from tellerhouse.model import CLIENTS
from tellerhouse.plans import fraud_sql as fraud
from tellerhouse.plans.loading_sql import SECOND, format_period_end
from tellerhouse.plans.staging_sql import (
    ACCEPTED_TRANSACTIONS,
    OPEN_END_SQL,
    STAGED_CLIENTS,
    TRANSACTION_COLUMNS_SQL,
)

NEW_TRANSACTIONS_SQL = f"""
SELECT {TRANSACTION_COLUMNS_SQL} FROM ({ACCEPTED_TRANSACTIONS}) EXCEPT FROM fact_transactions
"""

_CLIENT_STATE_SQL = f"[{', '.join(f'{name}::TEXT' for name in CLIENTS.attributes)}]"

CLIENT_CHANGE_HISTORY_SQL = format_period_end(f"""
WITH changes AS (
    SELECT *, {_CLIENT_STATE_SQL} AS state FROM ({STAGED_CLIENTS})
    QUALIFY coalesce(reject_reason, 'conflict') = 'conflict'
        AND count(*) OVER (PARTITION BY client_id, update_dt) = 1
), opened AS (
    SELECT client_id, count(*) AS open_count, max(effective_from) AS started,
           any_value({_CLIENT_STATE_SQL}) AS first_state
    FROM dim_clients_hist WHERE effective_to = {OPEN_END_SQL} GROUP BY client_id
), applied AS (
    FROM changes LEFT JOIN opened USING (client_id)
    WHERE coalesce(open_count, 0) < 2 AND coalesce(update_dt > started, true)
    QUALIFY state IS DISTINCT FROM
        coalesce(lag(state) OVER (PARTITION BY client_id ORDER BY update_dt), first_state)
)
SELECT h.* REPLACE (coalesce((SELECT min(update_dt) - {SECOND} FROM applied a
                              WHERE a.client_id = h.client_id AND h.effective_to = {OPEN_END_SQL}),
                             effective_to) AS effective_to)
FROM dim_clients_hist h
UNION ALL
SELECT {", ".join(CLIENTS.columns)}, update_dt,
       coalesce(lead(update_dt) OVER (PARTITION BY client_id ORDER BY update_dt) - {SECOND},
                {OPEN_END_SQL}),
       false
FROM applied
""")

DOCUMENT_ALERTS_SQL = " UNION ALL ".join(
    f"""SELECT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone,
               {event_type} AS event_type, trans_date::DATE AS report_dt FROM ({hits_sql})"""
    for event_type, hits_sql in [
        (1, fraud.EXPIRED_PASSPORT_HITS),
        (1, fraud.BLACKLISTED_PASSPORT_HITS),
        (2, fraud.EXPIRED_ACCOUNT_HITS),
    ]
)

REJECT_WINDOWS_SQL = """
SELECT terminal, time_bucket(INTERVAL 20 MINUTE, trans_date) - to_minutes(back) AS window_start,
       count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amt) FILTER (oper_result = 'REJECT'), 0) AS rejected_amt
FROM (SELECT *, unnest([0, 20, 40]) AS back FROM fact_transactions)
WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY ALL HAVING rejects >= 3
"""

CARD_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, trans_date - lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date)
                  > INTERVAL 20 MINUTE AS after_pause
    FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end,
       count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amt), 0) AS total_amt
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY card_num ORDER BY trans_date) AS n
      FROM marked)
GROUP BY card_num, n
"""

MATCHED_VERDICTS_SQL = """
SELECT trans_id, card_num, trans_date, amt, reviewed_at, is_fraud,
       date_sub('second', trans_date, reviewed_at) AS delay_seconds
FROM fact_transactions JOIN fraud_reviews USING (trans_id)
WHERE reviewed_at BETWEEN trans_date AND trans_date + INTERVAL 7 DAY
"""
