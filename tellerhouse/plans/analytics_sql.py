"""DuckDB reference queries for the analytics jobs, with exact results for the approximate jobs."""

from __future__ import annotations

from tellerhouse.plans.fraud_sql import (
    TRANSACTIONS_WITH_HOLDER,
    TRANSACTIONS_WITH_CITY,
    as_of_condition,
)
from tellerhouse.plans.staging_sql import STAGED_BLACKLIST, trim_sql

_DATED_CARD_TRANSACTIONS = (
    "FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL"
)
_IS_CONFIRMED_FRAUD = "trans_id IN (SELECT trans_id FROM fraud_reviews WHERE is_fraud)"

ACCOUNT_TURNOVER = f"""
WITH credited AS (
    SELECT DISTINCT t.*, account_num
    FROM (SELECT *, row_number() OVER () AS id FROM fact_transactions) t
    JOIN dim_cards_hist c ON c.card_num = t.card_num AND {as_of_condition("c")}
    WHERE oper_result = 'SUCCESS' AND oper_type IN ('DEPOSIT', 'WITHDRAW', 'PAYMENT')
      AND amt IS NOT NULL AND account_num IS NOT NULL
)
SELECT *, sum(deposits - withdrawals - payments) OVER (
              PARTITION BY account_num ORDER BY trans_day) AS running_net
FROM (SELECT account_num, trans_date::DATE AS trans_day, count(*) AS transactions,
             sum(if(oper_type = 'DEPOSIT', amt, 0)) AS deposits,
             sum(if(oper_type = 'WITHDRAW', amt, 0)) AS withdrawals,
             sum(if(oper_type = 'PAYMENT', amt, 0)) AS payments
      FROM credited GROUP BY ALL)
"""

CITY_ROLLUP = f"""
SELECT (3 - bit_count(grouping(terminal_city, terminal_type, trans_day)))::INT AS depth,
       terminal_city, terminal_type, trans_day, count(*) AS transactions,
       count(*) FILTER (oper_result = 'REJECT') AS rejects, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0) AS success_amt
FROM (SELECT *, trans_date::DATE AS trans_day FROM fact_transactions WHERE trans_date IS NOT NULL) t
LEFT JOIN dim_terminals_hist m ON m.terminal_id = t.terminal AND {as_of_condition("m")}
GROUP BY ROLLUP (terminal_city, terminal_type, trans_day) HAVING count(*) > 0
"""

CARD_VELOCITY = f"""
SELECT trans_id, card_num, trans_date, count(*) OVER last_hour AS count_1h,
       count(*) FILTER (oper_result = 'REJECT') OVER last_hour AS rejects_1h,
       count(*) OVER last_day AS count_24h, coalesce(sum(amt) OVER last_day, 0) AS amt_24h,
       date_sub('second', max(trans_date) OVER earlier, trans_date) AS idle_seconds
{_DATED_CARD_TRANSACTIONS}
WINDOW last_hour AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
       last_day AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 24 HOUR PRECEDING),
       earlier AS (PARTITION BY card_num ORDER BY trans_date
                   RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""

RETRO_SCREENING_HITS = f"""
WITH newly_listed AS (
    SELECT passport_num, min(entry_dt) AS entry_dt
    FROM ({STAGED_BLACKLIST}) ANTI JOIN fact_passport_blacklist USING (passport_num)
    WHERE reject_reason IS NULL GROUP BY passport_num
)
SELECT passport_num, entry_dt, count(*) AS transactions, count(DISTINCT card_num) AS cards,
       min(trans_date) AS first_trans_date, max(trans_date) AS last_trans_date,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0) AS success_amt
FROM ({TRANSACTIONS_WITH_HOLDER}) JOIN newly_listed USING (passport_num)
WHERE entry_dt::TIMESTAMP < trans_date GROUP BY ALL
"""

SCREENED_CLIENTS = f"""
SELECT *, EXISTS (FROM fact_passport_blacklist b WHERE b.passport_num = c.passport_num) AS listed
FROM (SELECT DISTINCT {trim_sql("client_id")} AS client_id,
             {trim_sql("passport_num")} AS passport_num FROM src_clients) c
WHERE client_id <> '' AND passport_num <> ''
"""

COMMON_POINTS_OF_PURCHASE = f"""
WITH victims AS (
    SELECT card_num, min(trans_date) AS defrauded_at {_DATED_CARD_TRANSACTIONS} AND {_IS_CONFIRMED_FRAUD} GROUP BY ALL
)
SELECT terminal,
       count(DISTINCT card_num) FILTER (
           trans_date < defrauded_at AND trans_date + INTERVAL 7 DAY >= defrauded_at) AS victims,
       count(DISTINCT card_num) AS cards, victims / cards AS victim_share
FROM ({_DATED_CARD_TRANSACTIONS} AND terminal IS NOT NULL) LEFT JOIN victims v USING (card_num)
GROUP BY terminal HAVING victims >= 2
"""

CARDS_USED_TOGETHER = """
WITH withdrawals AS (FROM fact_transactions WHERE oper_type = 'WITHDRAW')
SELECT a.card_num AS card_a, b.card_num AS card_b, count(DISTINCT terminal) AS terminals,
       min(greatest(a.trans_date, b.trans_date)) AS first_met,
       max(greatest(a.trans_date, b.trans_date)) AS last_met
FROM withdrawals a JOIN withdrawals b USING (terminal)
WHERE a.card_num < b.card_num
  AND b.trans_date BETWEEN a.trans_date - INTERVAL 5 MINUTE AND a.trans_date + INTERVAL 5 MINUTE
GROUP BY ALL HAVING terminals >= 2
"""

PROPAGATED_RISK = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT ['card', card_num] AS card, ['terminal', terminal] AS place
    FROM fact_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), links AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree
    FROM (SELECT card AS node, place AS neighbour FROM uses UNION ALL SELECT place, card FROM uses)
), nodes AS (
    SELECT DISTINCT node, node[1] = 'card' AND EXISTS (
        FROM fact_transactions WHERE card_num = node[2] AND {_IS_CONFIRMED_FRAUD}) AS seed
    FROM links
), bases AS (
    SELECT node, if(seed, 1 / sum(seed::INT) OVER (), 0) AS base FROM nodes
), scores(step, node, risk) AS (
    SELECT 0, node, base FROM bases
    UNION ALL
    SELECT step + 1, b.node, 0.15 * base + 0.85 * sum(risk / degree)
    FROM scores s JOIN links l ON l.node = s.node JOIN bases b ON b.node = l.neighbour
    WHERE step < 10 GROUP BY step, b.node, base
)
SELECT node[1] AS node_type, node[2] AS node_id, risk FROM scores WHERE step = 10
"""

EXACT_ACTIVE_CARDS = f"""
WITH seen AS (
    SELECT DISTINCT terminal_city, trans_date::DATE AS trans_day, card_num
    FROM ({TRANSACTIONS_WITH_CITY}) WHERE terminal_city IS NOT NULL AND card_num IS NOT NULL
)
SELECT terminal_city, trans_day, count(*) AS cards_day,
       (SELECT count(DISTINCT card_num) FROM seen w WHERE w.terminal_city = s.terminal_city
        AND w.trans_day BETWEEN s.trans_day - 6 AND s.trans_day) AS cards_week
FROM seen s GROUP BY terminal_city, trans_day
"""

SORTED_AMOUNTS = """
SELECT trans_date::DATE AS trans_day, oper_type, list(amt ORDER BY amt) AS amounts
FROM fact_transactions WHERE trans_date IS NOT NULL AND amt IS NOT NULL GROUP BY ALL
"""

HEAVY_HITTERS = """
SELECT key_type, key_value, count(*) AS estimated_rows
FROM (SELECT unnest(['card', 'terminal']) AS key_type, unnest([card_num, terminal]) AS key_value
      FROM fact_transactions)
WHERE key_value IS NOT NULL GROUP BY key_type, key_value
QUALIFY 1000 * count(*) >= sum(count(*)) OVER (PARTITION BY key_type)
"""
