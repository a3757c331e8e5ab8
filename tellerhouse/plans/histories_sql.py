"""DuckDB SQL equivalents of the dimension history jobs."""

from __future__ import annotations

from tellerhouse.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DATABASE_DIMENSIONS,
    DIMENSIONS,
    TERMINALS,
    Dimension,
)
from tellerhouse.plans.fraud_sql import as_of_condition
from tellerhouse.plans.loading_sql import SECOND, format_period_end
from tellerhouse.plans.staging_sql import (
    OPEN_END_SQL,
    cleaned_columns_sql,
    watermark_sql,
)

_IS_LIVE = f"effective_to = {OPEN_END_SQL} AND NOT deleted_flg"
_HAS_VALID_BOUNDS = "effective_from <= effective_to"


def _integrity_violations_sql(dimension: Dimension) -> str:
    key = dimension.key
    table = dimension.history_table
    return f"""(
WITH sound AS (
    SELECT {key} AS k, effective_from AS f, effective_to AS t, row_number() OVER () AS id
    FROM (SELECT DISTINCT * FROM {table} WHERE {_HAS_VALID_BOUNDS})
), found(k, fault) AS (
    SELECT {key}, 'null_bound' FROM {table} WHERE effective_from IS NULL OR effective_to IS NULL
    UNION SELECT {key}, 'inverted' FROM {table} WHERE effective_to < effective_from
    UNION SELECT {key}, 'repeated' FROM (FROM {table} EXCEPT ALL SELECT DISTINCT * FROM {table})
    UNION SELECT {key}, 'open_count' FROM {table}
          GROUP BY {key} HAVING count(*) FILTER (effective_to = {OPEN_END_SQL}) <> 1
    UNION SELECT k, 'overlap' FROM sound a JOIN sound b USING (k)
          WHERE a.id < b.id AND a.f <= b.t AND b.f <= a.t
    UNION SELECT k, 'gap' FROM sound a
          WHERE f > (SELECT max(t) + {SECOND} FROM sound b WHERE b.k = a.k AND b.f < a.f)
)
SELECT '{dimension.name}' AS dimension, k AS entity_key, fault FROM found WHERE k IS NOT NULL
UNION SELECT '{dimension.name}', NULL, 'null_key' FROM {table} WHERE {key} IS NULL
)"""


def _source_mismatches_sql(dimension: Dimension) -> str:
    key = dimension.key
    columns = ", ".join(dimension.columns)
    return f"""(
WITH source AS (
    SELECT {cleaned_columns_sql(dimension)},
           coalesce(update_dt, create_dt) > {watermark_sql(dimension)} AS late
    FROM {dimension.source_table} src
), opened AS (FROM {dimension.history_table} WHERE effective_to = {OPEN_END_SQL}),
live AS (SELECT {columns} FROM opened WHERE NOT deleted_flg),
sourced AS (SELECT {columns} FROM source),
unequal AS ((FROM live EXCEPT FROM sourced) UNION (FROM sourced EXCEPT FROM live))
SELECT DISTINCT '{dimension.name}' AS dimension, {key} AS entity_key,
       CASE WHEN NOT EXISTS (FROM source x WHERE x.{key} = u.{key}) THEN 'gone'
            WHEN NOT EXISTS (FROM opened x WHERE x.{key} = u.{key}) THEN 'not_loaded'
            WHEN NOT EXISTS (FROM live x WHERE x.{key} = u.{key}) THEN 'still_deleted'
            ELSE 'differs' END AS finding,
       EXISTS (FROM source x WHERE x.{key} = u.{key} AND late) AS after_mark
FROM unequal u WHERE {key} <> ''
)"""


def _link_status_sql(
    link: str, source_sql: str, join_key: str, dimension: Dimension, next_key: str
) -> str:
    history_table = dimension.history_table
    history_key = dimension.key
    return f"""
SELECT id, trans_date, '{link}' AS link, count(deleted_flg) AS versions,
       any_value(h.{next_key}) AS next_key,
       CASE WHEN t.{join_key} IS NULL THEN 'null_key'
            WHEN NOT EXISTS (FROM {history_table} x WHERE x.{history_key} = t.{join_key}) THEN 'unknown'
            WHEN count(deleted_flg) = 0 THEN 'uncovered'
            WHEN count(deleted_flg) > 1 THEN 'ambiguous'
            WHEN bool_or(deleted_flg) THEN 'deleted' ELSE 'ok' END AS status
FROM ({source_sql}) t LEFT JOIN {history_table} h ON h.{history_key} = t.{join_key} AND {as_of_condition("h")}
GROUP BY id, trans_date, t.{join_key}
"""


HISTORY_INTEGRITY_VIOLATIONS = " UNION ALL ".join(
    map(_integrity_violations_sql, DIMENSIONS)
)
SOURCE_MISMATCHES = " UNION ALL ".join(map(_source_mismatches_sql, DATABASE_DIMENSIONS))

LINK_STATUS_COUNTS = f"""
WITH dated AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM fact_transactions WHERE trans_date IS NOT NULL
), terminals AS (
    {_link_status_sql("terminal", "FROM dated", "terminal", TERMINALS, "terminal_id")}
), cards AS (
    {_link_status_sql("card", "FROM dated", "card_num", CARDS, "account_num")}
), one_card AS (FROM cards WHERE versions = 1), accounts AS (
    {_link_status_sql("account", "FROM one_card", "next_key", ACCOUNTS, "client")}
), one_account AS (FROM accounts WHERE versions = 1), clients AS (
    {_link_status_sql("client", "FROM one_account", "next_key", CLIENTS, "client_id")}
)
SELECT trans_date::DATE AS trans_day, link, status, count(*) AS transactions
FROM (FROM terminals UNION ALL FROM cards UNION ALL FROM accounts UNION ALL FROM clients)
GROUP BY ALL
"""

TRANSACTIONS_AFTER_DELETION = f"""
SELECT DISTINCT * EXCLUDE (deleted) FROM (
    SELECT trans_id, t.card_num, trans_date, amt,
           unnest(['terminal', 'card', 'account', 'client']) AS link,
           unnest([terminal, t.card_num, c.account_num, client]) AS entity_key,
           unnest([m.effective_from, c.effective_from, a.effective_from, p.effective_from])
               AS deleted_at,
           unnest([m.deleted_flg, c.deleted_flg, a.deleted_flg, p.deleted_flg]) AS deleted
    FROM fact_transactions t
    LEFT JOIN dim_terminals_hist m ON terminal_id = terminal AND {as_of_condition("m")}
    LEFT JOIN dim_cards_hist c ON c.card_num = t.card_num AND {as_of_condition("c")}
    LEFT JOIN dim_accounts_hist a ON a.account_num = c.account_num AND {as_of_condition("a")}
    LEFT JOIN dim_clients_hist p ON client_id = client AND {as_of_condition("p")}
    WHERE oper_result = 'SUCCESS')
WHERE deleted
"""

_TRACKED_COLUMNS = [*CLIENTS.attributes, "deleted_flg"]

CLIENT_ATTRIBUTE_CHANGES = " UNION ALL ".join(f"""(
SELECT client_id, effective_from AS changed_at, '{name}' AS attribute,
       lag({name}) OVER w::TEXT AS old_value, {name}::TEXT AS new_value
FROM dim_clients_hist WHERE client_id IS NOT NULL AND effective_from IS NOT NULL
WINDOW w AS (PARTITION BY client_id ORDER BY effective_from, effective_to, {", ".join(_TRACKED_COLUMNS)})
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
)""" for name in _TRACKED_COLUMNS)

_LIVE_IN_MID_FEBRUARY = (
    "NOT deleted_flg AND TIMESTAMP '2024-02-15' BETWEEN effective_from AND effective_to"
)

HOLDERS_IN_MID_FEBRUARY = f"""
SELECT card_num, account_num, valid_to, client, passport_num, passport_valid_to, phone
FROM (FROM dim_cards_hist WHERE {_LIVE_IN_MID_FEBRUARY} AND card_num IS NOT NULL)
LEFT JOIN (FROM dim_accounts_hist WHERE {_LIVE_IN_MID_FEBRUARY}) USING (account_num)
LEFT JOIN (FROM dim_clients_hist WHERE {_LIVE_IN_MID_FEBRUARY}) ON client_id = client
"""

HOLDER_TIMELINE = format_period_end(
    f"""
SELECT card_num, account_num, client, valid_to, passport_num, phone,
       greatest(c.effective_from, a.effective_from, p.effective_from) AS period_from,
       least(c.effective_to, a.effective_to, p.effective_to) AS period_to,
       c.deleted_flg OR a.deleted_flg OR p.deleted_flg AS any_deleted
FROM (SELECT DISTINCT * FROM dim_cards_hist WHERE {_HAS_VALID_BOUNDS}) c
JOIN (SELECT DISTINCT * FROM dim_accounts_hist WHERE {_HAS_VALID_BOUNDS}) a USING (account_num)
JOIN (SELECT DISTINCT * FROM dim_clients_hist WHERE {_HAS_VALID_BOUNDS}) p ON client_id = client
WHERE card_num IS NOT NULL AND period_from <= period_to
""",
    "period_to",
)

EXPIRING_DOCUMENTS = f"""
WITH documents AS (
    SELECT DISTINCT card_num, unnest(['account', 'passport']) AS document,
           unnest([valid_to, passport_valid_to]) AS expires_on
    FROM (FROM dim_cards_hist WHERE {_IS_LIVE} AND card_num IS NOT NULL)
    JOIN (FROM dim_accounts_hist WHERE {_IS_LIVE}) USING (account_num)
    LEFT JOIN (FROM dim_clients_hist WHERE {_IS_LIVE}) ON client_id = client
)
FROM (SELECT *, (expires_on - (SELECT max(trans_date)::DATE FROM fact_transactions))::INT
                    AS days_left,
             (SELECT max(trans_date) FROM fact_transactions t WHERE t.card_num = d.card_num)
                 AS last_used
      FROM documents d)
WHERE days_left BETWEEN 1 AND 30
"""

SHARED_PASSPORTS = format_period_end(
    f"""
WITH held AS (FROM dim_clients_hist WHERE NOT deleted_flg AND passport_num <> '' AND {_HAS_VALID_BOUNDS})
SELECT passport_num, a.client_id AS client_a, b.client_id AS client_b,
       min(greatest(a.effective_from, b.effective_from)) AS shared_from,
       max(least(a.effective_to, b.effective_to)) AS shared_to
FROM held a JOIN held b USING (passport_num)
WHERE a.client_id < b.client_id
  AND a.effective_from <= b.effective_to AND b.effective_from <= a.effective_to
GROUP BY ALL
""",
    "shared_to",
)

# DuckDB's levenshtein counts bytes, so check edit distance <= 1 by comparing prefixes and suffixes.
DUPLICATE_CLIENTS = f"""
WITH people AS (
    SELECT client_id, date_of_birth, lower(first_name) AS given, lower(last_name) AS family,
           passport_num
    FROM dim_clients_hist WHERE {_IS_LIVE} AND first_name <> '' AND last_name <> ''
)
SELECT a.client_id AS client_a, b.client_id AS client_b,
       min((a.family <> b.family)::INT) AS distance,
       coalesce(bool_or(a.passport_num = b.passport_num), false) AS same_passport
FROM people a JOIN people b USING (date_of_birth, given)
WHERE a.client_id < b.client_id AND list_bool_or(list_transform(
    range(length(a.family) + 1),
    lambda n: a.family[:n] = b.family[:n] AND (a.family[n + 2:] = b.family[n + 2:]
        OR a.family[n + 1:] = b.family[n + 2:] OR a.family[n + 2:] = b.family[n + 1:])))
GROUP BY ALL
"""

_CLIENT_LINKS = """
identifiers(client_id, kind, identifier) AS (
    SELECT client_id, 1, passport_num FROM dim_clients_hist
    UNION SELECT client_id, 2, nullif(phone, '+0 000 000-00-00') FROM dim_clients_hist
    UNION SELECT client_id, 3, account_num
          FROM dim_accounts_hist JOIN dim_clients_hist ON client_id = client
), links AS (
    SELECT DISTINCT a.client_id, b.client_id AS neighbour
    FROM identifiers a JOIN identifiers b USING (kind, identifier)
    WHERE identifier <> '' AND a.client_id <> b.client_id
)"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_CLIENT_LINKS}, reach(client_id, origin) AS (
    SELECT DISTINCT client_id, client_id FROM dim_clients_hist WHERE client_id IS NOT NULL
    UNION SELECT neighbour, origin FROM reach JOIN links USING (client_id)
)
SELECT client_id, min(origin) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY client_id
"""

BLACKLIST_DISTANCES = f"""
WITH RECURSIVE {_CLIENT_LINKS}, sized_links AS MATERIALIZED (
    FROM links JOIN ({IDENTITY_CLUSTERS}) USING (client_id)
), walks(client_id, hops, origin) AS (
    SELECT DISTINCT client_id, 0, client_id
    FROM dim_clients_hist SEMI JOIN fact_passport_blacklist USING (passport_num)
    WHERE client_id IS NOT NULL AND passport_num <> ''
    UNION
    SELECT neighbour, hops + 1, origin
    FROM walks JOIN sized_links USING (client_id) WHERE hops < cluster_size
)
SELECT client_id, hops, origin AS nearest_listed FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, origin) = 1
"""
