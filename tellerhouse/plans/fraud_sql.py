"""DuckDB reference queries for the fraud rules, the report and rule hit statistics."""

from __future__ import annotations


def as_of_condition(alias: str) -> str:
    """Return the point-in-time join condition between transactions ``t`` and the history ``alias``.

    ``IS TRUE`` stops DuckDB from range-joining all rows on time before it compares their keys.
    """
    return f"(t.trans_date BETWEEN {alias}.effective_from AND {alias}.effective_to) IS TRUE"


def _with_holder(events_sql: str) -> str:
    return f"""
SELECT t.*, c.account_num, a.client, a.valid_to,
       format('{{}} {{}} {{}}', coalesce(last_name, ''), coalesce(first_name, ''),
              coalesce(patronymic, '')) AS fio,
       passport_num, passport_valid_to, phone
FROM ({events_sql}) t
LEFT JOIN dim_cards_hist c ON c.card_num = t.card_num AND {as_of_condition("c")}
LEFT JOIN dim_accounts_hist a ON a.account_num = c.account_num AND {as_of_condition("a")}
LEFT JOIN dim_clients_hist p ON p.client_id = a.client AND {as_of_condition("p")}
"""


def _with_city(events_sql: str) -> str:
    return f"""
SELECT t.*, terminal_city
FROM ({events_sql}) t LEFT JOIN dim_terminals_hist m ON m.terminal_id = t.terminal AND {as_of_condition("m")}
"""


def _city_change_sql(minutes: int) -> str:
    return f"""
SELECT trans_id, card_num, trans_date, terminal, terminal_city,
       lag(trans_date) OVER card AS prev_trans_date, lag(terminal_city) OVER card AS prev_city
FROM ({TRANSACTIONS_WITH_CITY}) WHERE trans_date IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id, terminal, terminal_city)
QUALIFY prev_city <> terminal_city AND trans_date - prev_trans_date <= INTERVAL {minutes} MINUTE
"""


def _amount_probing_sql(minutes: int, reject_count: int) -> str:
    return f"""
SELECT trans_id, card_num, trans_date, terminal, amt,
       times[1] AS first_trans_date, amounts[1] AS first_amt
FROM (SELECT *, list(trans_date) OVER run AS times, list(amt) OVER run AS amounts,
             count(*) FILTER (oper_result = 'REJECT') OVER run AS rejected
      FROM (SELECT *, row_number() OVER (
                ORDER BY trans_date, trans_id, oper_result, amt, terminal) AS place
            FROM fact_transactions WHERE oper_type = 'WITHDRAW' AND trans_date IS NOT NULL)
      WINDOW run AS (PARTITION BY card_num ORDER BY place ROWS {reject_count} PRECEDING))
WHERE oper_result = 'SUCCESS' AND rejected = {reject_count}
  AND amounts = list_reverse_sort(list_distinct(amounts))
  AND trans_date - times[1] <= INTERVAL {minutes} MINUTE
"""


TRANSACTIONS_WITH_HOLDER = _with_holder("FROM fact_transactions")
TRANSACTIONS_WITH_CITY = _with_city("FROM fact_transactions")
ENRICHED_TRANSACTIONS = _with_city(TRANSACTIONS_WITH_HOLDER)

EXPIRED_PASSPORT_HITS = f"""
SELECT trans_id, card_num, trans_date, passport_num, passport_valid_to, fio, phone
FROM ({TRANSACTIONS_WITH_HOLDER}) WHERE passport_valid_to::TIMESTAMP < trans_date
"""

BLACKLISTED_PASSPORT_HITS = f"""
SELECT trans_id, card_num, trans_date, passport_num, entry_dt, fio, phone
FROM ({TRANSACTIONS_WITH_HOLDER}) JOIN fact_passport_blacklist USING (passport_num)
WHERE entry_dt::TIMESTAMP < trans_date
"""

EXPIRED_ACCOUNT_HITS = f"""
SELECT trans_id, card_num, trans_date, account_num, valid_to, passport_num, fio, phone
FROM ({TRANSACTIONS_WITH_HOLDER}) WHERE valid_to::TIMESTAMP < trans_date
"""

CITY_CHANGE_HITS = _city_change_sql(60)
AMOUNT_PROBING_HITS = _amount_probing_sql(20, 3)

CLIENT_CITY_CHANGE_HITS = f"""
SELECT client, trans_id, card_num, trans_date, terminal_city,
       lag(card_num) OVER holder AS prev_card_num, lag(trans_date) OVER holder AS prev_trans_date,
       lag(terminal_city) OVER holder AS prev_city
FROM ({ENRICHED_TRANSACTIONS}) WHERE client IS NOT NULL
WINDOW holder AS (PARTITION BY client ORDER BY trans_date, trans_id, card_num, terminal_city)
QUALIFY prev_city <> terminal_city AND trans_date - prev_trans_date <= INTERVAL 1 HOUR
"""

_RULES = [
    ("fraud_expired_passport", 1, EXPIRED_PASSPORT_HITS),
    ("fraud_blacklisted_passport", 1, BLACKLISTED_PASSPORT_HITS),
    ("fraud_expired_account", 2, EXPIRED_ACCOUNT_HITS),
    ("fraud_city_change", 3, _with_holder(CITY_CHANGE_HITS)),
    ("fraud_amount_probing", 4, _with_holder(AMOUNT_PROBING_HITS)),
]

RULE_HITS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, trans_id, card_num, trans_date AS event_dt,
               passport_num AS passport, fio, phone, {event_type} AS event_type,
               trans_date::DATE AS report_dt
        FROM ({hits_sql})""" for rule, event_type, hits_sql in _RULES
)

FULL_REPORT = f"SELECT * EXCLUDE (rule, trans_id, card_num) FROM ({RULE_HITS})"

LATEST_DAY_REPORT = f"""
FROM ({FULL_REPORT}) WHERE report_dt = (SELECT max(trans_date)::DATE FROM fact_transactions)
"""

NUMBERED_REPORT = f"""
SELECT report_dt,
       row_number() OVER (
           PARTITION BY report_dt ORDER BY event_dt, fio, passport, event_type, phone) AS row_no,
       * EXCLUDE (report_dt)
FROM ({FULL_REPORT})
"""

_THRESHOLD_SETTINGS = [
    *[(3, minutes, 0, _city_change_sql(minutes)) for minutes in (15, 30, 60, 120)],
    *[
        (4, minutes, n, _amount_probing_sql(minutes, n))
        for minutes in (10, 20, 40)
        for n in (2, 3, 4)
    ],
]

HITS_BY_THRESHOLD = " UNION ALL ".join(
    f"""SELECT {event_type} AS event_type, {minutes} AS window_minutes, {reject_count} AS rejects,
               count(*) AS hits, count(DISTINCT card_num) AS cards FROM ({hits_sql})"""
    for event_type, minutes, reject_count, hits_sql in _THRESHOLD_SETTINGS
)

DAILY_SUMMARY = f"""
WITH hits AS (
    SELECT *, min(report_dt) OVER (PARTITION BY passport, event_type) AS first_dt
    FROM ({FULL_REPORT})
), days AS (
    SELECT trans_date::DATE AS report_dt, unnest([1, 2, 3, 4]) AS event_type,
           count(*) AS transactions
    FROM fact_transactions WHERE trans_date IS NOT NULL GROUP BY 1
)
SELECT report_dt, event_type, count(event_dt) AS hits, count(DISTINCT passport) AS passports,
       count(DISTINCT passport) FILTER (first_dt = report_dt) AS new_passports,
       transactions, count(event_dt) / transactions AS hit_rate
FROM days LEFT JOIN hits USING (report_dt, event_type)
GROUP BY report_dt, event_type, transactions
"""

REPEAT_OFFENDERS = f"""
WITH RECURSIVE hits AS ({FULL_REPORT}), streaks AS (
    SELECT DISTINCT passport, report_dt AS last_dt, 1 AS days FROM hits
    UNION
    SELECT s.passport, h.report_dt, days + 1
    FROM streaks s JOIN hits h ON h.passport = s.passport AND h.report_dt = last_dt + 1
)
SELECT passport, count(*) AS hits, count(DISTINCT report_dt)::INT AS hit_days,
       (SELECT max(days) FROM streaks s WHERE s.passport = h.passport) AS longest_streak,
       min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt,
       array_to_string(list_sort(list(DISTINCT event_type)), ',') AS event_types
FROM hits h WHERE passport IS NOT NULL GROUP BY passport HAVING hit_days > 1
"""

CASES = f"""
WITH hits AS (FROM ({RULE_HITS}) WHERE card_num IS NOT NULL), openings AS (
    SELECT DISTINCT card_num, event_dt AS first_event_dt FROM hits
    QUALIFY count(*) OVER (PARTITION BY card_num ORDER BY event_dt
                           RANGE INTERVAL 1 DAY PRECEDING EXCLUDE GROUP) = 0
)
SELECT h.card_num, first_event_dt, max(event_dt) AS last_event_dt, count(*) AS hits,
       array_to_string(list_sort(list(DISTINCT rule)), ',') AS rules
FROM hits h ASOF JOIN openings o ON o.card_num = h.card_num AND event_dt >= first_event_dt
GROUP BY ALL
"""

TERMINAL_HOTSPOTS = f"""
SELECT report_dt, event_type,
       row_number() OVER (PARTITION BY report_dt, event_type
                          ORDER BY cards DESC, hits DESC, terminal)::INT AS place,
       terminal, cards, hits
FROM (SELECT trans_date::DATE AS report_dt, event_type, terminal,
             count(DISTINCT card_num) AS cards, count(*) AS hits
      FROM (SELECT *, 3 AS event_type FROM ({CITY_CHANGE_HITS})
            UNION ALL BY NAME SELECT *, 4 AS event_type FROM ({AMOUNT_PROBING_HITS}))
      WHERE terminal IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""

RULE_PRECISION = f"""
WITH flagged AS (
    SELECT DISTINCT unnest([rule, 'any']) AS rule_name, trans_id FROM ({RULE_HITS})
), names AS (
    SELECT unnest({[rule for rule, _, _ in _RULES] + ["any"]}) AS rule_name
)
SELECT rule_name, count(trans_id) AS flagged, count(is_fraud) AS reviewed,
       count(*) FILTER (is_fraud) AS confirmed,
       confirmed / nullif(reviewed, 0) AS rule_precision,
       confirmed / nullif((SELECT count(*) FROM fraud_reviews SEMI JOIN fact_transactions
                           USING (trans_id) WHERE is_fraud), 0) AS rule_recall
FROM names LEFT JOIN flagged USING (rule_name) LEFT JOIN fraud_reviews USING (trans_id)
GROUP BY rule_name
"""
