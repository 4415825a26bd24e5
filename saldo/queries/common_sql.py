"""Common table expressions (CTEs) shared by the DuckDB reference queries.

These implement the business rules as directly as SQL allows, with day-by-day recursion and plain
joins, so that they share no optimizations with the Spark plans under test.
"""

from saldo.functions.accounts import ASSET, LIABILITY, ROUBLE_CODES
from saldo.periods import OPENING_DAY, Period


def statement(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from CTEs followed by a final query."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def valid_on_sql(date_expr: str, table_alias: str = "a") -> str:
    return (
        f"{date_expr} BETWEEN {table_alias}.data_actual_date "
        f"AND coalesce({table_alias}.data_actual_end_date, DATE '9999-12-31')"
    )


def balance_sign_sql(char_type: str) -> str:
    return f"CASE {char_type} WHEN '{ASSET}' THEN 1 WHEN '{LIABILITY}' THEN -1 END"


def in_period_sql(column: str, period: Period) -> str:
    return f"{column} BETWEEN DATE '{period.start}' AND DATE '{period.end}'"


def date_range_sql(period: Period) -> str:
    return f"(SELECT DATE '{period.start}' + range::INT AS on_date FROM range({len(period)}))"


DAILY_RATES_CTE = """
daily_rates AS (
    SELECT currency_rk, data_actual_date AS on_date, max(reduced_cource) AS rate
    FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL GROUP BY ALL
)"""

RATED_POSTINGS_CTE = f"""{DAILY_RATES_CTE},
rated AS (
    SELECT p.*, coalesce(r.rate, 1) AS rate, r.rate IS NOT NULL AS rate_found
    FROM ft_posting_f p
    LEFT JOIN daily_rates r ON r.currency_rk = p.currency_rk AND r.on_date = p.oper_date
)"""

ENTRIES_CTE = f"""{RATED_POSTINGS_CTE},
entries AS (
    SELECT *, 'credit' AS side, credit_account_rk AS account_rk,
           debet_account_rk AS counterparty_rk, credit_amount AS amount
    FROM rated
    UNION ALL
    SELECT *, 'debet', debet_account_rk, credit_account_rk, debet_amount FROM rated
)"""

ACCOUNT_DAYS_CTE = f"""
account_days AS (
    SELECT d.account_rk, d.oper_date, left(max(account_number), 5) AS ledger_account,
           max(currency_code) AS currency_code, max(currency_rk) AS account_currency_rk
    FROM (SELECT credit_account_rk AS account_rk, oper_date FROM ft_posting_f
          UNION SELECT debet_account_rk, oper_date FROM ft_posting_f) d
    JOIN md_account_d a ON a.account_rk = d.account_rk AND {valid_on_sql("d.oper_date")}
    GROUP BY ALL
)"""

TURNOVER_SUMS = """
    sum(credit_amount) AS credit_amount, sum(credit_amount * rate) AS credit_amount_rub,
    sum(debet_amount) AS debet_amount, sum(debet_amount * rate) AS debet_amount_rub"""

OPENING_CTE = f"""
opening AS (
    SELECT DATE '{OPENING_DAY}' AS on_date, account_rk, balance_out,
           balance_out * coalesce(rate, 1) AS balance_out_rub
    FROM ft_balance_f b
    LEFT JOIN daily_rates r ON r.currency_rk = b.currency_rk AND r.on_date = DATE '{OPENING_DAY}'
)"""


def turnover_cte(prefix: str = "", postings: str = "true") -> str:
    """Build the ``<prefix>turnover`` mart CTE from rows matching the ``postings`` SQL predicate."""
    return f"""
{prefix}turnover AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, currency_rk, {TURNOVER_SUMS}
    FROM rated WHERE {postings} GROUP BY ALL
)"""


def balances_cte(period: Period, prefix: str = "") -> str:
    """Build the recursive ``<prefix>balances`` mart CTE, deriving each day from the day before."""

    def closing_balance_sql(suffix: str) -> str:
        movement = (
            f"{balance_sign_sql('d.char_type')} * (d.debit{suffix} - d.credit{suffix})"
        )
        return f"coalesce(y.balance_out{suffix}, 0) + {movement} AS balance_out{suffix}"

    select_list = f"""d.on_date, d.account_rk, d.char_type, d.currency_rk, d.currency_code,
        {closing_balance_sql("")}, {closing_balance_sql("_rub")}"""
    return f"""
{prefix}valid_days AS MATERIALIZED (
    SELECT v.*,
           coalesce(sum(t.debet_amount), 0) AS debit,
           coalesce(sum(t.debet_amount_rub), 0) AS debit_rub,
           coalesce(sum(t.credit_amount), 0) AS credit,
           coalesce(sum(t.credit_amount_rub), 0) AS credit_rub
    FROM (SELECT on_date, account_rk, max(char_type) AS char_type,
                 max(currency_rk) AS currency_rk, max(currency_code) AS currency_code
          FROM {date_range_sql(period)} JOIN md_account_d a ON {valid_on_sql("on_date")}
          GROUP BY ALL) v
    LEFT JOIN {prefix}turnover t ON t.on_date = v.on_date AND t.account_rk = v.account_rk
    GROUP BY ALL
),
{prefix}balances AS (
    SELECT {select_list}
    FROM {prefix}valid_days d
    LEFT JOIN (SELECT on_date, account_rk, max(balance_out) AS balance_out,
                      max(balance_out_rub) AS balance_out_rub
               FROM opening GROUP BY ALL) y
        ON y.account_rk = d.account_rk AND y.on_date + 1 = d.on_date
    WHERE NOT EXISTS (SELECT 1 FROM {prefix}valid_days e
                      WHERE e.account_rk = d.account_rk AND e.on_date + 1 = d.on_date)
    UNION ALL
    SELECT {select_list}
    FROM {prefix}valid_days d
    JOIN {prefix}balances y ON y.account_rk = d.account_rk AND y.on_date + 1 = d.on_date
)"""


def mart_ctes(period: Period) -> str:
    """Build the ``opening``, ``turnover`` and ``balances`` CTEs over all postings."""
    return ",".join(
        [RATED_POSTINGS_CTE, OPENING_CTE, turnover_cte(), balances_cte(period)]
    )


def bucket_sums_sql(measure: str, amount_expr: str) -> str:
    """Build a measure's rouble, foreign-currency and total sums. Expects account alias ``a``."""
    is_rouble_account = f"a.currency_code IN {ROUBLE_CODES}"
    return f"""
    sum(if({is_rouble_account}, {amount_expr}, 0)) AS {measure}_rub,
    sum(if(NOT {is_rouble_account}, {amount_expr}, 0)) AS {measure}_val,
    sum({amount_expr}) AS {measure}_total"""
