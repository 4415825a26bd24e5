"""Account statements with running totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from saldo.functions.amounts import or_zero
from saldo.operators.skew import HotKeys, join_salted, add_running_totals
from saldo.operators.turnover import entries, when_side

STATEMENT_KEYS = ["account_rk", "currency_rk"]
ORDER_COLUMNS = ["oper_date", "loaded_at"]


def build_statements(postings: DataFrame) -> DataFrame:
    """Return all entries with running debit and credit totals per account and currency.

    Entries that tie on posting date and load time share the same totals. Most statements are
    sorted within a single task. To avoid skew, hot accounts are pre-aggregated by sort key,
    accumulated in blocks across the cluster, and joined back to their entries.
    """
    all_entries = entries(postings, "currency_rk", *ORDER_COLUMNS)
    is_hot_key = HotKeys.find(all_entries, "account_rk").salts("account_rk") > 1
    amounts = {
        f"running_{side}": or_zero(when_side(side, col("amount")))
        for side in ("debet", "credit")
    }

    running_window = Window.partitionBy(*STATEMENT_KEYS).orderBy(*ORDER_COLUMNS)
    regular_statements = all_entries.filter(~is_hot_key).withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )

    hot_entries = all_entries.filter(is_hot_key)
    subtotals = hot_entries.groupBy(*STATEMENT_KEYS, *ORDER_COLUMNS).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    running_totals = add_running_totals(
        subtotals, STATEMENT_KEYS, ORDER_COLUMNS, {name: col(name) for name in amounts}
    )
    return regular_statements.unionByName(
        join_salted(hot_entries, running_totals, STATEMENT_KEYS + ORDER_COLUMNS)
    ).select(
        *STATEMENT_KEYS, *ORDER_COLUMNS, "side", "counterparty_rk", "amount", *amounts
    )
