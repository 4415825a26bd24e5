"""DuckDB SQL for the expected state of the streaming sinks after all postings are processed."""

from saldo.queries.common_sql import RATED_POSTINGS_CTE, statement, turnover_cte
from saldo.queries.dates import JANUARY
from saldo.queries.marts_sql import JANUARY_BALANCES

DISTINCT_POSTINGS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM ft_posting_f"

TURNOVER_BY_CURRENCY = statement(
    RATED_POSTINGS_CTE, turnover_cte(), "SELECT * FROM turnover"
)

CLOSING_BALANCES = f"{JANUARY_BALANCES} WHERE on_date = DATE '{JANUARY.end}'"

HOURLY_ARRIVALS = """
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS postings,
       count(*) FILTER (loaded_at::DATE - oper_date > 1) AS late_postings,
       count(*) FILTER (last_day(oper_date) < loaded_at::DATE) AS closed_month_postings,
       max(loaded_at::DATE - oper_date)::INT AS max_delay_days,
       min(oper_date) AS earliest_oper_date
FROM ft_posting_f GROUP BY ALL"""
