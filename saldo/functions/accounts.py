"""Column expressions for classifying accounts by number, type and currency code."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

# Account types. Both letters are Cyrillic (U+0410, U+041F): a Latin "A" is an unknown type.
ASSET = "А"
LIABILITY = "П"

# Legacy and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

LEDGER_ACCOUNT_LENGTH = 5


def ledger_account(account_number: Column | str = "account_number") -> Column:
    """Extract the ledger account prefix of an account number. Shorter strings are unchanged."""
    return substring(account_number, 1, LEDGER_ACCOUNT_LENGTH).alias("ledger_account")


def balance_sign(char_type: Column) -> Column:
    """Return the sign applied to a net debit: 1 for assets, -1 for liabilities, otherwise null."""
    return when(char_type == ASSET, 1).when(char_type == LIABILITY, -1)


def currency_bucket(currency_code: str = "currency_code") -> Column:
    """Return ``rub`` for a rouble code, ``val`` for any other code, and null for a null code."""
    code = col(currency_code)
    return (
        when(code.isin(*ROUBLE_CODES), "rub")
        .when(code.isNotNull(), "val")
        .alias("bucket")
    )
