"""DuckDB reference SQL for the analytical queries with exact, deterministic results."""

from saldo.functions.accounts import ASSET, LIABILITY
from saldo.queries.common_sql import (
    ACCOUNT_DAYS_CTE,
    ENTRIES_CTE,
    RATED_POSTINGS_CTE,
    bucket_sums_sql,
    mart_ctes,
    balance_sign_sql,
    statement,
)
from saldo.queries.dates import JANUARY

_MONTH_START = "date_trunc('month', p.oper_date)::DATE AS month_start"
_CREDIT_ACCOUNT_JOIN = (
    "account_days a ON a.account_rk = credit_account_rk AND a.oper_date = p.oper_date"
)

AVERAGE_BALANCES = statement(
    mart_ctes(JANUARY),
    """
SELECT account_rk, count(*)::INT AS valid_days, count(balance_out)::INT AS known_days,
       avg(balance_out) AS avg_balance, avg(balance_out_rub) AS avg_balance_rub,
       min(balance_out_rub) AS min_balance_rub, max(balance_out_rub) AS max_balance_rub
FROM balances GROUP BY ALL""",
)

REVALUED_BALANCES = statement(
    mart_ctes(JANUARY),
    f"""
SELECT account_rk, b.currency_rk, rate, balance_out, balance_out_rub,
       balance_out * rate AS revalued_rub, revalued_rub - balance_out_rub AS difference
FROM (SELECT * FROM balances WHERE on_date = DATE '{JANUARY.end}') b
ASOF JOIN daily_rates r ON r.currency_rk = b.currency_rk AND r.on_date <= b.on_date""",
)

CURRENCY_POSITIONS = statement(
    mart_ctes(JANUARY),
    f"""
SELECT on_date, currency_code, count(*) AS accounts,
       coalesce(sum(balance_out) FILTER (char_type = '{ASSET}'), 0) AS assets,
       coalesce(sum(balance_out) FILTER (char_type = '{LIABILITY}'), 0) AS liabilities,
       assets - liabilities AS net,
       coalesce(sum({balance_sign_sql("char_type")} * balance_out_rub), 0) AS net_rub
FROM balances GROUP BY on_date, currency_code""",
)

BALANCE_BREAKDOWN = statement(
    mart_ctes(JANUARY),
    f"""
SELECT d.on_date, d.account_rk, d.char_type, coalesce(y.balance_out, 0) AS previous_balance,
       debit AS debet_amount, credit AS credit_amount,
       {balance_sign_sql("d.char_type")} * (debit - credit) AS movement, b.balance_out
FROM valid_days d JOIN balances b USING (on_date, account_rk)
LEFT JOIN (SELECT on_date, account_rk, balance_out FROM balances
           UNION ALL SELECT on_date, account_rk, max(balance_out) FROM opening GROUP BY ALL) y
    ON y.account_rk = d.account_rk AND y.on_date + 1 = d.on_date""",
)

TRIAL_BALANCE = statement(
    ENTRIES_CTE,
    ACCOUNT_DAYS_CTE,
    f"""
SELECT {_MONTH_START}, level, if(level = 0, '', left(ledger_account, 2 * level - 1)) AS code,
       count(*) AS entries,
       coalesce(sum(amount * rate) FILTER (side = 'debet'), 0) AS turn_deb,
       coalesce(sum(amount * rate) FILTER (side = 'credit'), 0) AS turn_cre
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM entries) p
LEFT JOIN account_days USING (account_rk, oper_date)
GROUP BY ALL""",
)

LEDGER_TURNOVER = statement(
    RATED_POSTINGS_CTE,
    ACCOUNT_DAYS_CTE,
    f"""
SELECT {_MONTH_START}, ledger_account,
       {bucket_sums_sql("turn_deb", "coalesce(debet_amount * rate, 0)")},
       {bucket_sums_sql("turn_cre", "coalesce(credit_amount * rate, 0)")}
FROM rated p LEFT JOIN {_CREDIT_ACCOUNT_JOIN}
GROUP BY ALL""",
)

TOP_ACCOUNTS = statement(
    RATED_POSTINGS_CTE,
    ACCOUNT_DAYS_CTE,
    f"""
SELECT month_start, ledger_account,
       (row_number() OVER (PARTITION BY month_start, ledger_account
                           ORDER BY round(credit_amount_rub, 2) DESC, account_rk))::INT AS place,
       account_rk, postings, credit_amount_rub
FROM (SELECT {_MONTH_START}, ledger_account, account_rk, count(*) AS postings,
             sum(credit_amount * rate) AS credit_amount_rub
      FROM rated p JOIN {_CREDIT_ACCOUNT_JOIN}
      WHERE credit_amount IS NOT NULL AND ledger_account IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10""",
)

LEDGER_CORRESPONDENCE = statement(
    RATED_POSTINGS_CTE,
    ACCOUNT_DAYS_CTE,
    f"""
SELECT {_MONTH_START}, d.ledger_account AS debet_ledger, a.ledger_account AS credit_ledger,
       count(*) AS postings, sum(debet_amount * rate) AS debet_amount_rub,
       sum(credit_amount * rate) AS credit_amount_rub
FROM rated p LEFT JOIN {_CREDIT_ACCOUNT_JOIN}
LEFT JOIN account_days d ON d.account_rk = p.debet_account_rk AND d.oper_date = p.oper_date
GROUP BY ALL""",
)

ROLLING_CREDIT = statement(
    RATED_POSTINGS_CTE,
    """
daily AS (
    SELECT credit_account_rk AS account_rk, oper_date AS on_date,
           coalesce(sum(credit_amount * rate), 0) AS credit_amount_rub
    FROM rated GROUP BY ALL
)""",
    """
SELECT d.*,
       coalesce(sum(e.credit_amount_rub) FILTER (e.on_date >= d.on_date - 7), 0) AS prior_7_rub,
       coalesce(sum(e.credit_amount_rub), 0) AS prior_30_rub,
       count(e.on_date)::INT AS prior_30_active_days
FROM daily d
LEFT JOIN daily e
    ON e.account_rk = d.account_rk AND e.on_date BETWEEN d.on_date - 30 AND d.on_date - 1
GROUP BY ALL""",
)

ACCOUNT_STATEMENTS = statement(
    ENTRIES_CTE,
    """
SELECT account_rk, currency_rk, oper_date, loaded_at, side, counterparty_rk, amount,
       coalesce(sum(if(side = 'debet', amount, 0)) OVER so_far, 0) AS running_debet,
       coalesce(sum(if(side = 'credit', amount, 0)) OVER so_far, 0) AS running_credit
FROM entries
WINDOW so_far AS (PARTITION BY account_rk, currency_rk ORDER BY oper_date, loaded_at)""",
)

DORMANT_ACCOUNTS = statement(
    ENTRIES_CTE,
    """
SELECT *, (DATE '2018-03-31' - coalesce(last_posting_date, opened_date))::INT AS idle_days
FROM (SELECT account_rk, min(data_actual_date) AS opened_date FROM md_account_d GROUP BY ALL
      HAVING bool_or(data_actual_date <= DATE '2018-03-31'
                     AND coalesce(data_actual_end_date >= DATE '2018-03-31', true)))
LEFT JOIN (SELECT account_rk, max(oper_date) AS last_posting_date
           FROM entries WHERE oper_date <= DATE '2018-03-31' GROUP BY ALL) USING (account_rk)
WHERE idle_days >= 30""",
)

LINKED_ACCOUNTS = statement(
    """
links AS MATERIALIZED (
    SELECT credit_account_rk AS account_rk, debet_account_rk AS neighbour FROM ft_posting_f
    UNION SELECT debet_account_rk, credit_account_rk FROM ft_posting_f
)""",
    """
least_linked(account_rk, component_rk) USING KEY (account_rk) AS (
    SELECT DISTINCT account_rk, account_rk FROM links
    UNION ALL
    SELECT l.account_rk, min(changed.component_rk)
    FROM least_linked changed
    JOIN links l ON l.neighbour = changed.account_rk
    JOIN recurring.least_linked known ON known.account_rk = l.account_rk
    WHERE changed.component_rk < known.component_rk
    GROUP BY l.account_rk
)""",
    "SELECT *, count(*) OVER (PARTITION BY component_rk) AS component_size FROM least_linked",
)

FLOW_RANKS = statement(
    RATED_POSTINGS_CTE,
    """
links AS MATERIALIZED (
    SELECT debet_account_rk AS payer, credit_account_rk AS payee,
           sum(credit_amount * rate)
           / sum(sum(credit_amount * rate)) OVER (PARTITION BY debet_account_rk) AS share
    FROM rated WHERE debet_account_rk <> credit_account_rk AND credit_amount * rate > 0
    GROUP BY 1, 2
)""",
    """
scores_0 AS MATERIALIZED (
    SELECT account_rk, 1 / count(*) OVER () AS score
    FROM (SELECT payer AS account_rk FROM links UNION SELECT payee FROM links)
)""",
    *(f"""
scores_{iteration + 1} AS MATERIALIZED (
    SELECT s.account_rk,
           0.85 * coalesce(received, 0)
           + (0.15 + 0.85 * sum(if(s.account_rk IN (SELECT payer FROM links), 0, s.score)) OVER ())
             / count(*) OVER () AS score
    FROM scores_{iteration} s
    LEFT JOIN (SELECT payee, sum(share * score) AS received
               FROM links JOIN scores_{iteration} ON account_rk = payer GROUP BY payee)
        ON payee = s.account_rk
)""" for iteration in range(20)),
    "SELECT * FROM scores_20",
)

FUNDS_FROM_UNKNOWN_ACCOUNTS = statement(
    """
links AS MATERIALIZED (
    SELECT DISTINCT debet_account_rk AS payer, credit_account_rk AS payee, oper_date
    FROM ft_posting_f WHERE credit_amount > 0 AND debet_account_rk <> credit_account_rk
)""",
    """
paths AS (
    SELECT payee AS account_rk, 1 AS hops, oper_date
    FROM links WHERE payer NOT IN (SELECT account_rk FROM md_account_d)
    UNION
    SELECT l.payee, p.hops + 1, l.oper_date
    FROM paths p JOIN links l ON l.payer = p.account_rk AND l.oper_date >= p.oper_date
    WHERE p.hops < 4
)""",
    """
SELECT account_rk, min(hops) AS min_hops, min(oper_date) AS first_reached
FROM paths SEMI JOIN md_account_d USING (account_rk) GROUP BY ALL""",
)
