"""DuckDB SQL for the mart queries."""

from saldo.queries.common_sql import (
    ACCOUNT_DAYS_CTE,
    DAILY_RATES_CTE,
    ENTRIES_CTE,
    OPENING_CTE,
    RATED_POSTINGS_CTE,
    TURNOVER_SUMS,
    balances_cte,
    mart_ctes,
    statement,
    turnover_cte,
    valid_on_sql,
    in_period_sql,
)
from saldo.queries.dates import JANUARY, QUARTER

_TURNOVER_ROWS = "SELECT * EXCLUDE (currency_rk) FROM turnover"
_BALANCE_ROWS = "SELECT on_date, account_rk, balance_out, balance_out_rub FROM balances"

OPENING_BALANCES = statement(DAILY_RATES_CTE, OPENING_CTE, "SELECT * FROM opening")

ONE_DAY_TURNOVER = statement(
    RATED_POSTINGS_CTE,
    turnover_cte(postings="oper_date = DATE '2018-01-09'"),
    _TURNOVER_ROWS,
)

ALL_DAYS_TURNOVER = statement(RATED_POSTINGS_CTE, turnover_cte(), _TURNOVER_ROWS)

TURNOVER_WITHOUT_WITHDRAWN_LOADS = statement(
    RATED_POSTINGS_CTE,
    turnover_cte(postings="""oper_date NOT IN (DATE '2018-01-09', DATE '2018-01-10')
                    OR loaded_at < TIMESTAMP '2018-01-10'"""),
    _TURNOVER_ROWS,
)

JANUARY_BALANCES = statement(mart_ctes(JANUARY), _BALANCE_ROWS)

FIRST_DAY_BALANCES = f"{JANUARY_BALANCES} WHERE on_date = DATE '{JANUARY.start}'"

QUARTER_BALANCES = statement(mart_ctes(QUARTER), _BALANCE_ROWS)

RESTATED_BALANCES = statement(
    mart_ctes(JANUARY),
    turnover_cte("old_", "loaded_at < TIMESTAMP '2018-02-01'"),
    balances_cte(JANUARY, "old_"),
    f"""
SELECT n.on_date, n.account_rk, o.balance_out AS old_balance_out,
       o.balance_out_rub AS old_balance_out_rub, n.balance_out, n.balance_out_rub
FROM balances n JOIN old_balances o USING (on_date, account_rk)
WHERE EXISTS (SELECT 1 FROM ft_posting_f p
              WHERE p.credit_account_rk = n.account_rk AND p.oper_date <= n.on_date
                AND {in_period_sql("p.oper_date", JANUARY)} AND p.loaded_at >= TIMESTAMP '2018-02-01')""",
)

DOUBLE_ENTRY_TURNOVER = statement(
    ENTRIES_CTE,
    """
SELECT oper_date AS on_date, account_rk,
       sum(amount) FILTER (side = 'credit') AS credit_amount,
       sum(amount * rate) FILTER (side = 'credit') AS credit_amount_rub,
       sum(amount) FILTER (side = 'debet') AS debet_amount,
       sum(amount * rate) FILTER (side = 'debet') AS debet_amount_rub
FROM entries GROUP BY ALL""",
)

INTERVAL_RATE_TURNOVER = statement(
    f"""
in_force AS (
    SELECT d.*, r.reduced_cource
    FROM (SELECT DISTINCT currency_rk, oper_date FROM ft_posting_f) d
    JOIN md_exchange_rate_d r ON r.currency_rk = d.currency_rk AND {valid_on_sql("d.oper_date", "r")}
    WHERE r.reduced_cource IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.currency_rk, d.oper_date
                               ORDER BY r.data_actual_date DESC, r.reduced_cource DESC) = 1
)""",
    f"""
SELECT oper_date AS on_date, credit_account_rk AS account_rk, {TURNOVER_SUMS},
       count(*) - count(reduced_cource) AS unrated_postings
FROM (SELECT *, coalesce(reduced_cource, 1) AS rate
      FROM ft_posting_f LEFT JOIN in_force USING (currency_rk, oper_date))
GROUP BY ALL""",
)

ACCOUNT_CURRENCY_TURNOVER = statement(
    DAILY_RATES_CTE,
    ACCOUNT_DAYS_CTE,
    f"""
SELECT oper_date AS on_date, credit_account_rk AS account_rk, {TURNOVER_SUMS}
FROM (SELECT p.*, coalesce(r.rate, 1) AS rate
      FROM ft_posting_f p
      LEFT JOIN account_days a ON a.account_rk = p.credit_account_rk AND a.oper_date = p.oper_date
      LEFT JOIN daily_rates r ON r.currency_rk = a.account_currency_rk AND r.on_date = p.oper_date)
GROUP BY ALL""",
)
