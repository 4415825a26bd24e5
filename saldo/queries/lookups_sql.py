"""DuckDB SQL for the lookup queries."""

from saldo.functions.accounts import LIABILITY, ROUBLE_CODES
from saldo.queries.common_sql import (
    RATED_POSTINGS_CTE,
    statement,
    valid_on_sql,
    in_period_sql,
)
from saldo.queries.dates import JANUARY

ONE_DAY_POSTINGS = "SELECT * FROM ft_posting_f WHERE oper_date = DATE '2018-01-09'"

JANUARY_POSTINGS = (
    f"SELECT * FROM ft_posting_f p WHERE {in_period_sql('oper_date', JANUARY)}"
)

JANUARY_POSTINGS_TO_LIABILITIES = f"""{JANUARY_POSTINGS}
AND EXISTS (SELECT 1 FROM md_account_d a
            WHERE a.account_rk = p.credit_account_rk AND a.char_type = '{LIABILITY}'
              AND {valid_on_sql("p.oper_date")})"""

MONTH_END_VERSIONS = f"""
SELECT DATE '{JANUARY.end}' AS on_date, * FROM md_account_d a WHERE {valid_on_sql("on_date")}"""

JANUARY_VERSIONS = f"""
SELECT * FROM md_account_d
WHERE data_actual_date <= DATE '{JANUARY.end}'
  AND coalesce(data_actual_end_date >= DATE '{JANUARY.start}', true)"""

VERSION_CHAPTERS = f"""
SELECT account_rk, data_actual_date, data_actual_end_date, account_number[1:5] AS ledger_account,
       coalesce(trim(c.chapter, ' '), '') AS chapter,
       CASE currency_code IN {ROUBLE_CODES} WHEN true THEN 'rub' WHEN false THEN 'val' END AS bucket
FROM ({JANUARY_VERSIONS})
LEFT JOIN md_ledger_account_s c ON trim(c.chapter, ' ') = trim(account_number[1:5], ' ')"""

POSTINGS_IN_ROUBLES = statement(
    RATED_POSTINGS_CTE,
    """
SELECT * EXCLUDE (loaded_at), credit_amount * rate AS credit_amount_rub,
       debet_amount * rate AS debet_amount_rub
FROM rated""",
)

REPORT_PERIODS = """
SELECT report_date,
       (date_trunc('month', report_date) - INTERVAL 1 MONTH)::DATE AS from_date,
       last_day(from_date) AS to_date, from_date - 1 AS prev_date
FROM (SELECT oper_date AS report_date FROM ft_posting_f
      UNION SELECT data_actual_date FROM md_account_d)"""
