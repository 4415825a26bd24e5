"""DuckDB SQL for the data quality checks that do not require decoding files."""

from saldo.functions.accounts import ASSET, LIABILITY
from saldo.periods import OPENING_DAY
from saldo.queries.common_sql import (
    ENTRIES_CTE,
    RATED_POSTINGS_CTE,
    date_range_sql,
    mart_ctes,
    balance_sign_sql,
    statement,
    valid_on_sql,
    in_period_sql,
)
from saldo.queries.dates import JANUARY, QUARTER
from saldo.tables import DETAIL_TABLES

DUPLICATE_FILES = """
SELECT file_id, target_table, first_value(file_id) OVER arrival AS first_file_id,
       (row_number() OVER arrival)::INT AS copy_number, octet_length(content) AS byte_count
FROM extract_files
WINDOW arrival AS (PARTITION BY target_table, content ORDER BY received_at, file_id)
QUALIFY copy_number > 1"""

COLUMN_PROFILES = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
FROM {table.name}""" for table in DETAIL_TABLES for column in table.columns)

LOAD_THROUGHPUT = """
SELECT upper(table_name) AS table_name, start_time::DATE AS load_date, count(*) AS loads,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows, count(duration) AS timed_loads,
       median(duration) AS median_seconds,
       sum(row_count) FILTER (duration IS NOT NULL) / sum(duration) AS rows_per_second
FROM (SELECT *, CASE WHEN row_count IS NOT NULL AND end_time > start_time
                     THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS duration
      FROM load_logs)
GROUP BY 1, 2"""

AMBIGUOUS_KEYS = f"""
SELECT 'rate' AS kind, currency_rk AS key_rk, data_actual_date AS on_date, count(*) AS row_count
FROM md_exchange_rate_d r
WHERE EXISTS (SELECT 1 FROM ft_posting_f p
              WHERE p.currency_rk = r.currency_rk AND p.oper_date = r.data_actual_date)
   OR data_actual_date = DATE '{OPENING_DAY}'
      AND currency_rk IN (SELECT currency_rk FROM ft_balance_f)
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'opening', account_rk, DATE '{OPENING_DAY}', count(*)
FROM ft_balance_f GROUP BY account_rk HAVING count(*) > 1
UNION ALL
SELECT 'version', account_rk, on_date, count(*)
FROM {date_range_sql(QUARTER)} JOIN md_account_d a ON {valid_on_sql("on_date")}
GROUP BY account_rk, on_date HAVING count(*) > 1
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY on_date) = 1"""

GAPS_AND_OVERLAPS = statement(
    """
versions AS (
    SELECT DISTINCT * FROM md_account_d
    WHERE coalesce(data_actual_end_date >= data_actual_date, true)
)""",
    f"""
stretches AS (
    SELECT c.account_rk, from_date, count(a.account_rk) AS versions,
           lead(from_date) OVER (PARTITION BY c.account_rk ORDER BY from_date) - 1 AS to_date
    FROM (SELECT account_rk, data_actual_date AS from_date FROM versions
          UNION SELECT account_rk, data_actual_end_date + 1 FROM versions) c
    LEFT JOIN versions a ON a.account_rk = c.account_rk AND {valid_on_sql("from_date")}
    WHERE from_date IS NOT NULL
    GROUP BY c.account_rk, from_date
)""",
    """
runs AS (
    SELECT *, CASE versions WHEN 0 THEN 'gap' WHEN 1 THEN 'sound' ELSE 'overlap' END AS kind,
           row_number() OVER (PARTITION BY account_rk ORDER BY from_date)
           - row_number() OVER (PARTITION BY account_rk, least(versions, 2)
                                ORDER BY from_date) AS run
    FROM stretches
)""",
    """
SELECT account_rk, kind, min(from_date) AS from_date,
       CASE WHEN count(to_date) = count(*) THEN max(to_date) END AS to_date,
       max(versions)::INT AS max_versions
FROM runs WHERE kind = 'overlap' OR kind = 'gap' AND runs.to_date IS NOT NULL
GROUP BY account_rk, kind, run""",
)

COMPACT_ACCOUNTS = statement(
    """
versions AS (
    SELECT DISTINCT
           struct_pack(account_rk, account_number, char_type, currency_rk, currency_code) AS says,
           data_actual_date AS starts, coalesce(data_actual_end_date, DATE '99999-01-01') AS ends
    FROM md_account_d WHERE ends >= starts
)""",
    """
first_days AS (
    SELECT DISTINCT says, starts FROM versions v
    WHERE NOT EXISTS (SELECT 1 FROM versions o WHERE o.says IS NOT DISTINCT FROM v.says
                      AND v.starts - 1 BETWEEN o.starts AND o.ends)
)""",
    """
last_days AS (
    SELECT says, ends FROM versions v
    WHERE NOT EXISTS (SELECT 1 FROM versions o WHERE o.says IS NOT DISTINCT FROM v.says
                      AND v.ends + 1 BETWEEN o.starts AND o.ends)
)""",
    """
SELECT starts AS data_actual_date, nullif(ends, DATE '99999-01-01') AS data_actual_end_date, says.*
FROM (SELECT f.says, starts, min(ends) AS ends
      FROM first_days f JOIN last_days l ON l.says IS NOT DISTINCT FROM f.says AND ends >= starts
      GROUP BY ALL)""",
)

INVALID_ATTRIBUTES = statement(
    rf"""
judged AS (
    SELECT *, coalesce(regexp_full_match(account_number, '\d{{20}}'), false) AS good_number,
           coalesce(regexp_full_match(currency_code, '\d{{3}}'), false) AS good_code,
           coalesce(char_type IN ('{ASSET}', '{LIABILITY}'), false) AS good_type,
           (SELECT list(characteristic) FROM md_ledger_account_s c
            WHERE c.ledger_account = a.account_number[1:5]) AS usual_types
    FROM md_account_d a
)""",
    """
found AS (
    SELECT account_rk, data_actual_date, unnest([
        if(data_actual_end_date < data_actual_date, 'bad_dates', NULL),
        if(good_number, NULL, 'bad_number'),
        if(good_type, NULL, 'bad_type'),
        if(good_code, NULL, 'bad_currency'),
        if(good_number AND good_code
           AND replace(currency_code, '643', '810') <> replace(account_number[6:8], '643', '810'),
           'currency_mismatch', NULL),
        if(good_number AND usual_types IS NULL, 'not_in_chart', NULL),
        if(good_number AND good_type AND list_count(usual_types) > 0
           AND NOT list_contains(usual_types, char_type), 'type_mismatch', NULL)
    ]) AS problem
    FROM judged
)""",
    "SELECT DISTINCT * FROM found WHERE problem IS NOT NULL",
)

DISTINCT_POSTINGS_WITH_COUNTS = """
SELECT * EXCLUDE (loaded_at), count(*) AS copies, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM ft_posting_f GROUP BY ALL"""

ORPHAN_POSTINGS = statement(
    ENTRIES_CTE,
    f"""
SELECT account_rk, side, currency_rk,
       CASE WHEN account_rk IN (SELECT account_rk FROM md_account_d) THEN 'not_valid'
            ELSE 'unknown_account' END AS reason,
       count(*) AS postings, sum(amount) AS amount,
       min(oper_date) AS first_date, max(oper_date) AS last_date
FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM md_account_d a
                  WHERE a.account_rk = e.account_rk AND {valid_on_sql("e.oper_date")})
GROUP BY account_rk, side, currency_rk""",
)

MISSING_RATES = statement(
    RATED_POSTINGS_CTE,
    """
SELECT g.*, r.on_date AS last_rate_date, r.rate AS last_rate
FROM (SELECT currency_rk, oper_date, count(*) AS postings, sum(credit_amount) AS credit_amount
      FROM rated WHERE currency_rk IS NOT NULL AND NOT rate_found GROUP BY ALL) g
ASOF LEFT JOIN daily_rates r ON r.currency_rk = g.currency_rk AND r.on_date < g.oper_date""",
)

CONTROL_TOTALS = """
SELECT oper_date, currency_rk, count(*) AS postings,
       count(*) - count(p.debet_amount + p.credit_amount) AS incomplete,
       count(*) FILTER (abs(p.debet_amount - p.credit_amount) > 0.005) AS unequal,
       coalesce(sum(p.debet_amount), 0) AS debet_amount,
       coalesce(sum(p.credit_amount), 0) AS credit_amount,
       coalesce(sum(p.debet_amount), 0) - coalesce(sum(p.credit_amount), 0) AS imbalance
FROM ft_posting_f p GROUP BY ALL"""

REVERSAL_CANDIDATES = """
SELECT r.* EXCLUDE (loaded_at), candidates, original_date,
       (r.oper_date - original_date)::INT AS days_after
FROM (SELECT * FROM ft_posting_f WHERE credit_amount < 0) r,
LATERAL (SELECT count(*) AS candidates, max(c.oper_date) AS original_date
         FROM ft_posting_f c
         WHERE c.credit_account_rk = r.credit_account_rk AND c.debet_account_rk = r.debet_account_rk
           AND c.currency_rk IS NOT DISTINCT FROM r.currency_rk
           AND c.credit_amount = -r.credit_amount
           AND c.debet_amount IS NOT DISTINCT FROM -r.debet_amount
           AND c.oper_date <= r.oper_date)"""

ROLLFORWARD_BREAKS = statement(
    mart_ctes(JANUARY),
    f"""
SELECT account_rk, char_type, coalesce(o.amount, 0) AS opening, coalesce(t.debit, 0) AS turn_deb,
       coalesce(t.credit, 0) AS turn_cre,
       coalesce(o.amount, 0) + {balance_sign_sql("char_type")} * (turn_deb - turn_cre) AS expected,
       balance_out AS closing
FROM balances
LEFT JOIN (SELECT account_rk, max(balance_out) AS amount FROM ft_balance_f GROUP BY ALL) o
    USING (account_rk)
LEFT JOIN (SELECT credit_account_rk AS account_rk, sum(debet_amount) AS debit,
                  sum(credit_amount) AS credit
           FROM ft_posting_f WHERE {in_period_sql("oper_date", JANUARY)} GROUP BY ALL) t USING (account_rk)
WHERE on_date = DATE '{JANUARY.end}' AND abs(closing - expected) > 0.005""",
)

NEGATIVE_BALANCE_PERIODS = statement(
    mart_ctes(JANUARY),
    f"""
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*)::INT AS day_count,
       min(balance_out) AS lowest_balance, max(on_date) = DATE '{JANUARY.end}' AS still_negative
FROM (SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS run
      FROM balances WHERE balance_out < -0.005)
GROUP BY account_rk, run""",
)
