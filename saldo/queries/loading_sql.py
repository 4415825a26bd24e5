"""DuckDB reference SQL for the loading queries that do not read raw file contents."""

from saldo.queries.common_sql import statement
from saldo.tables import ACCOUNTS

ALL_ACCOUNTS = "SELECT * FROM md_account_d"

STAGED_ROWS_EMPTY_AS_NULL = f"""
SELECT stg_row_id, {", ".join(f"nullif({name}, '') AS {name}" for name in ACCOUNTS.columns)}
FROM stg_account_d"""

WAREHOUSE_INVENTORY = """
SELECT * FROM (VALUES
    ('ds', 'ft_posting_f', 7, (SELECT count(*) FROM ft_posting_f)),
    ('ds', 'ft_balance_f', 4, (SELECT count(*) FROM ft_balance_f)),
    ('ds', 'md_account_d', 7, (SELECT count(*) FROM md_account_d)),
    ('ds', 'md_exchange_rate_d', 5, (SELECT count(*) FROM md_exchange_rate_d)),
    ('ds', 'md_ledger_account_s', 4, (SELECT count(*) FROM md_ledger_account_s)),
    ('logs', 'load_logs', 5, (SELECT count(*) FROM load_logs)),
    ('dm', 'dm_account_turnover_f', 6, 0),
    ('dm', 'dm_account_balance_f', 4, 0),
    ('dm', 'dm_f101_round_f', 17, 0),
    ('dm', 'dm_f101_round_f_v2', 17, 0)
) AS tables(layer, table_name, column_count, row_count)"""

CONTINUED_AUDIT_TRAIL = """
SELECT log_id, table_name, row_count FROM load_logs
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM load_logs) + place, table_name, row_count
FROM (VALUES
    (1, 'MD_LEDGER_ACCOUNT_S', (SELECT count(*) FROM md_ledger_account_s)),
    (2, 'FT_BALANCE_F', (SELECT count(*) FROM ft_balance_f)),
    (3, 'FT_POSTING_F', (SELECT count(*) FROM ft_posting_f)),
    (4, 'MD_ACCOUNT_D', (SELECT count(*) FROM md_account_d))
) AS loads(place, table_name, row_count)"""


def _parse_date_sql(column: str) -> str:
    return rf"""CASE
        WHEN regexp_matches({column}, '^0000|0000$') THEN NULL
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({column}, '%Y-%m-%d')
        WHEN regexp_full_match({column}, '\d\d\.\d\d\.\d{{4}}') THEN try_strptime({column}, '%d.%m.%Y')
    END::DATE"""


def _parse_integer_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '[+-]?\d+') THEN try_cast({column} AS BIGINT) END"


_VALIDATED_ROWS_CTE = f"""
parsed AS (
    SELECT *, {_parse_date_sql("data_actual_date")} AS starts, {_parse_date_sql("data_actual_end_date")} AS ends,
           {_parse_integer_sql("account_rk")} AS account, {_parse_integer_sql("currency_rk")} AS currency
    FROM ({STAGED_ROWS_EMPTY_AS_NULL})
),
checked AS (
    SELECT stg_row_id, starts AS data_actual_date, ends AS data_actual_end_date,
           account AS account_rk, account_number, char_type, currency AS currency_rk, currency_code,
           CASE WHEN p.data_actual_date IS NULL THEN ['data_actual_date', 'missing']
                WHEN starts IS NULL THEN ['data_actual_date', 'malformed']
                WHEN p.data_actual_end_date IS NOT NULL AND ends IS NULL
                    THEN ['data_actual_end_date', 'malformed']
                WHEN p.account_rk IS NULL THEN ['account_rk', 'missing']
                WHEN account IS NULL THEN ['account_rk', 'malformed']
                WHEN length(account_number) > 20 THEN ['account_number', 'too_long']
                WHEN length(char_type) > 1 THEN ['char_type', 'too_long']
                WHEN p.currency_rk IS NOT NULL AND currency IS NULL
                    THEN ['currency_rk', 'malformed']
                WHEN length(currency_code) > 3 THEN ['currency_code', 'too_long']
           END AS fault
    FROM parsed p
)"""

CONFORMED_ACCOUNT_ROWS = statement(
    _VALIDATED_ROWS_CTE,
    """
SELECT * EXCLUDE (fault) FROM checked WHERE fault IS NULL
UNION ALL BY NAME
SELECT stg_row_id, fault[1] AS error_column, fault[2] AS error
FROM checked WHERE fault IS NOT NULL""",
)

MERGED_ACCOUNTS = statement(
    _VALIDATED_ROWS_CTE,
    """
winners AS (
    SELECT * EXCLUDE (stg_row_id, fault) FROM checked WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_rk, data_actual_date
                               ORDER BY stg_row_id DESC) = 1
)""",
    """
SELECT *, 'kept' AS outcome FROM md_account_d ANTI JOIN winners USING (account_rk, data_actual_date)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN md_account_d USING (account_rk, data_actual_date)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN md_account_d USING (account_rk, data_actual_date)""",
)
