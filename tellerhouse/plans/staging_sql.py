"""DuckDB SQL equivalents of the staging jobs.

Workbooks cannot be parsed in SQL, so queries on the spreadsheet feeds expect a table
``sheet_rows(file_path, row_no, a_is_number, a, b, c, d)``, where row 0 marks an unreadable file.
"""

from __future__ import annotations

from tellerhouse.model import ACCOUNTS, CARDS, CLIENTS, TEXT, TEXT_LIMITS, Dimension

OPEN_END_SQL = "TIMESTAMP '2999-12-31'"
INITIAL_WATERMARK_SQL = "TIMESTAMP '1899-01-01'"
TRANSACTION_COLUMNS_SQL = (
    "trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal"
)
TERMINAL_COLUMNS_SQL = "terminal_id, terminal_type, terminal_city, terminal_address"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def cleaned_columns_sql(dimension: Dimension) -> str:
    """Build a select list that trims text and renames source columns to the history schema."""
    return ", ".join(
        f"{trim_sql(source_column) if data_type == TEXT else source_column} AS {name}"
        for name, data_type in dimension.columns.items()
        for source_column in [f"src.{dimension.source_name(name)}"]
    )


def watermark_sql(dimension: Dimension) -> str:
    return f"(SELECT coalesce(max(effective_from), {INITIAL_WATERMARK_SQL}) FROM {dimension.history_table})"


def staged_changes_sql(dimension: Dimension, watermark: str) -> str:
    exceeds_max_length = " OR ".join(
        f"length({name}) > {TEXT_LIMITS[name]}"
        for name in dimension.columns
        if name in TEXT_LIMITS
    )
    return f"""
SELECT *, CASE WHEN coalesce({dimension.key}, '') = '' THEN 'no_key'
               WHEN {exceeds_max_length} THEN 'too_long'
               WHEN count(*) OVER (PARTITION BY {dimension.key}) > 1 THEN 'conflict'
          END AS reject_reason
FROM (SELECT DISTINCT {cleaned_columns_sql(dimension)},
             date_trunc('second', coalesce(src.update_dt, create_dt) + INTERVAL 500 MILLISECOND)
                 AS update_dt
      FROM {dimension.source_table} src
      WHERE coalesce(src.update_dt, create_dt) > {watermark})
"""


STAGED_ACCOUNTS = staged_changes_sql(ACCOUNTS, watermark_sql(ACCOUNTS))
STAGED_CARDS = staged_changes_sql(CARDS, watermark_sql(CARDS))
STAGED_CLIENTS = staged_changes_sql(CLIENTS, watermark_sql(CLIENTS))


def _manifest_sql(files_sql: str) -> str:
    return rf"""
WITH files AS ({files_sql}), stems AS (
    SELECT *, regexp_replace(string_split(file_path, '/')[-1], '\.[^.]*$', '') AS stem FROM files
), named AS (
    SELECT source_table, file_path,
           CASE WHEN source_table = 'transaction_lines'
                    THEN if(contains(stem, 'transactions'), 'transactions', NULL)
                WHEN contains(stem, 'terminals') THEN 'terminals'
                WHEN contains(stem, 'passport_blacklist') THEN 'passport_blacklist' END AS feed,
           if(stem LIKE '%0000', NULL,
              try_strptime(regexp_extract(stem, '_(\d{{8}})$', 1), '%d%m%Y')::DATE) AS file_dt
    FROM stems
)
SELECT *, if(feed IS NULL OR file_dt IS NULL, NULL,
             dense_rank() OVER (PARTITION BY feed ORDER BY file_dt))::INT AS delivery_no
FROM named
"""


MANIFEST = _manifest_sql("""
    SELECT 'transaction_lines' AS source_table, file_path FROM transaction_lines
    UNION SELECT 'feed_workbooks', file_path FROM feed_workbooks
""")

STAGED_TRANSACTIONS = rf"""
WITH split AS (
    SELECT file_path, line_no, file_dt,
           list_transform(
               regexp_extract_all(raw_line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
               lambda f: if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
           ) AS raw
    FROM transaction_lines JOIN ({MANIFEST}) USING (file_path)
    WHERE feed = 'transactions' AND file_dt IS NOT NULL
      AND line_no <> 1 AND {trim_sql("raw_line")} <> ''
), fields AS (
    SELECT *, list_transform(raw, lambda x: nullif({trim_sql("x")}, '')) AS f FROM split
), typed AS (
    SELECT *,
           if(regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?')
                  AND f[2] NOT LIKE '0000%',
              date_trunc('second', try_cast(f[2] AS TIMESTAMP) + INTERVAL 500 MILLISECOND),
              NULL) AS moment,
           if(regexp_full_match(f[3], '-?\d+([.,]\d+)?'),
              try_cast(replace(f[3], ',', '.') AS DECIMAL(18, 2)), NULL) AS amount
    FROM fields
), judged AS (
    SELECT *, CASE WHEN len(f) <> 7 THEN 'field_count'
                   WHEN f[2] IS NOT NULL AND moment IS NULL THEN 'bad_date'
                   WHEN f[3] IS NOT NULL AND amount IS NULL THEN 'bad_amount'
                   WHEN length(f[4]) > 30 OR length(f[7]) > 10
                     OR greatest(length(f[1]), length(f[5]), length(f[6])) > 20 THEN 'too_long'
              END AS reject_reason, reject_reason IS NULL AS ok
    FROM typed
)
SELECT file_path, line_no, file_dt, if(ok, f[1], NULL) AS trans_id,
       if(ok, moment, NULL) AS trans_date, if(ok, f[4], NULL) AS card_num,
       if(ok, f[5], NULL) AS oper_type, if(ok, amount, NULL) AS amt,
       if(ok, f[6], NULL) AS oper_result, if(ok, f[7], NULL) AS terminal, reject_reason
FROM judged
"""

ACCEPTED_TRANSACTIONS = f"""
SELECT * EXCLUDE (reject_reason) FROM ({STAGED_TRANSACTIONS}) WHERE reject_reason IS NULL
"""

DATABASE_TABLES = f"""
WITH staged AS ({ACCEPTED_TRANSACTIONS})
SELECT 'append' AS write_mode, file_dt, {TRANSACTION_COLUMNS_SQL} FROM staged
UNION ALL
SELECT 'replace', file_dt, {TRANSACTION_COLUMNS_SQL} FROM staged
WHERE file_dt = (SELECT max(file_dt) FROM ({MANIFEST}) WHERE feed = 'transactions')
"""

_PENDING_SHEET_ROWS = f"""
SELECT file_path, row_no, file_dt, feed, a_is_number,
       {", ".join(f"nullif({trim_sql(f's.{cell}')}, '') AS {cell}" for cell in "abcd")}
FROM sheet_rows s JOIN ({MANIFEST}) USING (file_path)
WHERE source_table = 'feed_workbooks' AND file_dt IS NOT NULL AND row_no <> 1
"""

STAGED_TERMINALS = f"""
SELECT file_path, row_no, file_dt,
       a AS terminal_id, b AS terminal_type, c AS terminal_city, d AS terminal_address,
       CASE WHEN row_no = 0 THEN 'unreadable'
            WHEN a IS NULL THEN 'no_key'
            WHEN length(a) > 10 OR length(b) > 5 OR length(c) > 50 OR length(d) > 300
                THEN 'too_long'
            WHEN count(DISTINCT [b, c, d]) OVER (PARTITION BY file_dt, a) > 1 THEN 'conflict'
       END AS reject_reason
FROM ({_PENDING_SHEET_ROWS})
WHERE feed = 'terminals' AND (row_no = 0 OR coalesce(a, b, c, d) IS NOT NULL)
"""

STAGED_BLACKLIST = rf"""
SELECT file_path, row_no, file_dt, b AS passport_num,
       CASE WHEN a_is_number THEN DATE '1899-12-30' + trunc(a::DOUBLE)::INT
            WHEN regexp_full_match(a, '\d{{4}}-\d\d-\d\d') THEN try_cast(a AS DATE) END AS entry_dt,
       CASE WHEN row_no = 0 THEN 'unreadable'
            WHEN a IS NOT NULL AND entry_dt IS NULL THEN 'bad_date'
            WHEN length(b) > 20 THEN 'too_long' END AS reject_reason
FROM ({_PENDING_SHEET_ROWS})
WHERE feed = 'passport_blacklist' AND (row_no = 0 OR coalesce(a, b) IS NOT NULL)
"""

DELIVERIES = f"""
SELECT feed, file_dt, delivery_no, count(*) AS files,
       lag(file_dt) OVER (PARTITION BY feed ORDER BY file_dt) AS previous_dt
FROM ({MANIFEST}) WHERE delivery_no IS NOT NULL GROUP BY feed, file_dt, delivery_no
"""

CONTROL_TOTALS = f"""
WITH staged AS (
    SELECT 'transactions' AS feed, * FROM ({STAGED_TRANSACTIONS})
    UNION ALL BY NAME SELECT 'terminals' AS feed, * FROM ({STAGED_TERMINALS})
    UNION ALL BY NAME SELECT 'passport_blacklist' AS feed, * FROM ({STAGED_BLACKLIST})
)
SELECT feed, file_dt, files,
       count(*) FILTER (reject_reason = 'unreadable') AS unreadable_files,
       count(file_path) FILTER (reject_reason IS NULL) AS accepted_rows,
       count(*) FILTER (reject_reason <> 'unreadable') AS rejected_rows,
       if(feed = 'transactions', count(*) FILTER (trans_date::DATE < file_dt), NULL) AS late_rows,
       if(feed = 'transactions', coalesce(sum(amt), 0), NULL) AS total_amt
FROM ({DELIVERIES}) LEFT JOIN staged USING (feed, file_dt)
GROUP BY feed, file_dt, files
"""

SNAPSHOT_DIFFERENCES = f"""
WITH states AS (
    SELECT file_dt AS state_dt, {TERMINAL_COLUMNS_SQL} FROM ({STAGED_TERMINALS}) WHERE reject_reason IS NULL
    UNION
    SELECT NULL, {TERMINAL_COLUMNS_SQL} FROM dim_terminals_hist WHERE effective_to = {OPEN_END_SQL} AND NOT deleted_flg
), deliveries AS (
    SELECT * FROM ({DELIVERIES}) WHERE feed = 'terminals'
), earlier AS (
    SELECT file_dt, {TERMINAL_COLUMNS_SQL}
    FROM deliveries JOIN states ON state_dt IS NOT DISTINCT FROM previous_dt
), later AS (
    SELECT file_dt, {TERMINAL_COLUMNS_SQL} FROM deliveries JOIN states ON state_dt = file_dt
)
SELECT file_dt, 'added' AS side, {TERMINAL_COLUMNS_SQL} FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT file_dt, 'removed', {TERMINAL_COLUMNS_SQL} FROM (FROM earlier EXCEPT FROM later)
"""

BLACKLIST_REMOVALS = f"""
WITH listed AS (
    SELECT * FROM ({STAGED_BLACKLIST}) WHERE reject_reason IS NULL AND passport_num IS NOT NULL
)
SELECT d.file_dt, l.passport_num, l.file_dt AS last_seen_dt, min(l.entry_dt) AS entry_dt
FROM ({DELIVERIES}) d JOIN listed l ON l.file_dt = d.previous_dt
WHERE d.feed = 'passport_blacklist' AND last_day(d.file_dt) = last_day(l.file_dt)
  AND NOT EXISTS (FROM listed n WHERE n.file_dt = d.file_dt AND n.passport_num = l.passport_num)
GROUP BY ALL
"""

_SENDER = "array_to_string(string_split(file_path, '/')[:-2], '/') AS sender"

_RECEIVED_FILES = _manifest_sql(r"""
    SELECT DISTINCT file_path,
           if(regexp_matches(lower(file_path), '\.xls'), 'feed_workbooks', 'transaction_lines')
               AS source_table
    FROM feed_receipts
""")

DELIVERY_GAPS = f"""
WITH sent AS (
    SELECT DISTINCT feed, {_SENDER}, file_dt, max(file_dt) OVER (PARTITION BY feed) AS newest
    FROM (({MANIFEST}) UNION ALL ({_RECEIVED_FILES})) WHERE delivery_no IS NOT NULL
), due AS (
    SELECT feed, sender, newest,
           unnest(generate_series(min(file_dt), newest, INTERVAL 1 DAY))::DATE AS file_dt
    FROM sent GROUP BY feed, sender, newest
), missed AS (
    SELECT *, file_dt - (row_number() OVER (PARTITION BY feed, sender ORDER BY file_dt))::INT AS gap
    FROM due ANTI JOIN sent USING (feed, sender, file_dt)
)
SELECT feed, sender, min(file_dt) AS first_missed, max(file_dt) AS last_missed, count(*) AS days,
       bool_or(file_dt = newest) AS ongoing
FROM missed GROUP BY feed, sender, gap
"""

SENDER_PUNCTUALITY = f"""
WITH uploads AS (
    SELECT feed, {_SENDER}, file_dt, file_path,
           date_sub('second', file_dt + INTERVAL 30 HOUR,
                    min(received_at) OVER (PARTITION BY file_path)) AS delay
    FROM feed_receipts JOIN ({_RECEIVED_FILES}) USING (file_path) WHERE delivery_no IS NOT NULL
)
SELECT feed, sender, count(DISTINCT file_dt) AS days_sent,
       count(DISTINCT file_dt) FILTER (delay > 0) AS days_late,
       greatest(max(delay), 0) AS longest_delay_seconds,
       count(*) - count(DISTINCT file_path) AS repeated_uploads
FROM uploads GROUP BY feed, sender
"""

SENDER_COVERAGE = f"""
WITH files AS (
    SELECT feed, file_dt, {_SENDER}
    FROM ({MANIFEST}) WHERE delivery_no IS NOT NULL
)
SELECT feed, d.file_dt, sender, bool_or(s.file_dt = d.file_dt) AS arrived
FROM (SELECT DISTINCT feed, file_dt FROM files) d JOIN files s USING (feed)
GROUP BY ALL
"""

LATENESS = f"""
SELECT file_dt, (file_dt - trans_date::DATE)::INT AS days_late, count(*) AS transactions,
       coalesce(sum(amt), 0) AS total_amt
FROM ({ACCEPTED_TRANSACTIONS}) WHERE trans_date IS NOT NULL GROUP BY ALL
"""
