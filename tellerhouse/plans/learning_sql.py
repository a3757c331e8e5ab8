"""DuckDB SQL equivalents of the ML job outputs that do not depend on model fitting."""

from __future__ import annotations

from tellerhouse.plans.fraud_sql import as_of_condition

CARD_FEATURES = """
SELECT card_num, ln(count(*)) AS activity,
       count(*) FILTER (oper_type IN ('WITHDRAW', 'DEPOSIT')) / count(*) AS cash_share,
       coalesce(avg(ln(1 + abs(amt::DOUBLE))), 0) AS amount_level
FROM fact_transactions WHERE card_num IS NOT NULL GROUP BY card_num
"""

DAILY_CASH = f"""
SELECT terminal_city, trans_date::DATE AS day, sum(amt) AS cash
FROM (SELECT DISTINCT t.*, terminal_city
      FROM (SELECT *, row_number() OVER () AS id FROM fact_transactions) t
      JOIN dim_terminals_hist m ON m.terminal_id = t.terminal AND {as_of_condition("m")})
WHERE oper_type = 'WITHDRAW' AND oper_result = 'SUCCESS' AND amt > 0 AND terminal_city IS NOT NULL
GROUP BY ALL
"""
