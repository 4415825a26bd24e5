"""DuckDB SQL for the Form 101 queries."""

from saldo.periods import Period
from saldo.queries.common_sql import (
    balances_cte,
    bucket_sums_sql,
    mart_ctes,
    statement,
    turnover_cte,
    in_period_sql,
)
from saldo.queries.dates import (
    FEBRUARY,
    JANUARY,
    MARCH,
    QUARTER,
    get_period_since_opening,
)
from saldo.tables import FORM_101, FORM_101_MEASURES, TURNOVER_MART

_AMOUNTS = ",".join(bucket_sums_sql(measure, measure) for measure in FORM_101_MEASURES)


def _versions_sql(month: Period) -> str:
    return f"""(
    SELECT *, account_number[1:5] AS ledger_account FROM md_account_d
    WHERE data_actual_date <= DATE '{month.end}'
      AND coalesce(data_actual_end_date >= DATE '{month.start}', true))"""


def _form_101_sql(month: Period, prefix: str = "") -> str:
    """Build the SQL for one month's report, with joins that fan out to every row combination."""
    opening_table = "opening" if month == JANUARY else f"{prefix}balances"
    return f"""
SELECT DATE '{month.start}' AS from_date, DATE '{month.end}' AS to_date,
       coalesce(trim(chart_chapter, ' '), '') AS chapter, ledger_account,
       char_type AS characteristic, {_AMOUNTS}
FROM {_versions_sql(month)} a
LEFT JOIN (SELECT account_rk, debet_amount_rub AS turn_deb, credit_amount_rub AS turn_cre
           FROM {prefix}turnover WHERE {in_period_sql("on_date", month)}) USING (account_rk)
LEFT JOIN (SELECT account_rk, balance_out_rub AS balance_in
           FROM {opening_table} WHERE on_date = DATE '{month.eve}') USING (account_rk)
LEFT JOIN (SELECT account_rk, balance_out_rub AS balance_out
           FROM {prefix}balances WHERE on_date = DATE '{month.end}') USING (account_rk)
LEFT JOIN (SELECT chapter AS chart_chapter FROM md_ledger_account_s)
    ON trim(chart_chapter, ' ') = trim(ledger_account, ' ')
GROUP BY chart_chapter, ledger_account, char_type"""


def _round_trip_sql(report_sql: str) -> str:
    """Wrap a report query to simulate a CSV round trip, which turns empty strings into nulls."""
    return f"""
SELECT * REPLACE (nullif(chapter, '') AS chapter, nullif(ledger_account, '') AS ledger_account,
                  nullif(characteristic, '') AS characteristic)
FROM ({report_sql})"""


JANUARY_FORM_101 = statement(mart_ctes(JANUARY), _form_101_sql(JANUARY))

JANUARY_FORM_101_COPY = _round_trip_sql(JANUARY_FORM_101)

FEBRUARY_FORM_101_COPY = _round_trip_sql(
    statement(
        mart_ctes(get_period_since_opening(FEBRUARY.end)), _form_101_sql(FEBRUARY)
    )
)

RESTORED_MARTS = statement(
    mart_ctes(JANUARY),
    f"""
SELECT table_name, {", ".join(TURNOVER_MART.columns)}, balance_out, {", ".join(FORM_101.columns)}
FROM (
    SELECT 'dm_account_turnover_f' AS table_name, * FROM turnover
    UNION ALL BY NAME SELECT 'dm_account_balance_f' AS table_name, * FROM opening
    UNION ALL BY NAME SELECT 'dm_account_balance_f' AS table_name, * FROM balances
    UNION ALL BY NAME SELECT 'dm_f101_round_f' AS table_name, * FROM ({_round_trip_sql(_form_101_sql(JANUARY))})
)""",
)

QUARTER_FORM_101 = statement(
    mart_ctes(QUARTER),
    " UNION ALL ".join(map(_form_101_sql, (JANUARY, FEBRUARY, MARCH))),
)

RESTATED_JANUARY_AND_TIMELY_FEBRUARY = statement(
    mart_ctes(JANUARY),
    turnover_cte("timely_", "loaded_at::DATE <= oper_date + 1"),
    balances_cte(get_period_since_opening(FEBRUARY.end), "timely_"),
    f"{_form_101_sql(JANUARY)} UNION ALL {_form_101_sql(FEBRUARY, 'timely_')}",
)

_SUMMARIES_CTE = f"""
summaries AS (
    SELECT account_rk, balance_in, coalesce(turnover_rows, 0) AS turnover_rows,
           turn_deb, turn_cre, balance_out
    FROM (SELECT DISTINCT account_rk FROM {_versions_sql(JANUARY)})
    LEFT JOIN (SELECT account_rk, max(balance_out_rub) AS balance_in
               FROM opening GROUP BY ALL) USING (account_rk)
    LEFT JOIN (SELECT account_rk, count(*) AS turnover_rows, sum(debet_amount_rub) AS turn_deb,
                      sum(credit_amount_rub) AS turn_cre
               FROM turnover WHERE {in_period_sql("on_date", JANUARY)} GROUP BY ALL) USING (account_rk)
    LEFT JOIN (SELECT account_rk, balance_out_rub AS balance_out
               FROM balances WHERE on_date = DATE '{JANUARY.end}') USING (account_rk)
)"""

ACCOUNT_SUMMARIES = statement(
    mart_ctes(JANUARY), _SUMMARIES_CTE, "SELECT * FROM summaries"
)

FORM_101_DEDUPLICATED = statement(
    mart_ctes(JANUARY),
    _SUMMARIES_CTE,
    f"""
latest AS (
    SELECT * FROM {_versions_sql(JANUARY)}
    QUALIFY row_number() OVER (
        PARTITION BY account_rk
        ORDER BY data_actual_date DESC, account_number DESC NULLS LAST,
                 char_type DESC NULLS LAST, currency_code DESC NULLS LAST) = 1
)""",
    f"""
SELECT DATE '{JANUARY.start}' AS from_date, DATE '{JANUARY.end}' AS to_date,
       coalesce((SELECT max(trim(c.chapter, ' ')) FROM md_ledger_account_s c
                 WHERE c.ledger_account = a.ledger_account), '') AS chapter,
       a.ledger_account, a.char_type AS characteristic, {_AMOUNTS}
FROM latest a JOIN summaries USING (account_rk)
GROUP BY a.ledger_account, a.char_type""",
)
