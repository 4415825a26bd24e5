"""Merge staged changes into the versioned account table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, max_by

from saldo.operators.conform import validate_rows
from saldo.plans.stages import stage
from saldo.session import cached, materialize
from saldo.sources.warehouse import Warehouse
from saldo.tables import ACCOUNTS, REJECTED_ACCOUNTS

VERSION_KEY = ["account_rk", "data_actual_date"]


def _get_latest_changes(validated_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the latest valid staged row per version key, labelled as an update or an insert."""
    existing_keys_df = accounts.groupBy(*VERSION_KEY).agg(
        lit("updated").alias("outcome")
    )
    return (
        validated_df.filter(isnull("fault"))
        .groupBy(*(f"values.{name}" for name in VERSION_KEY))
        .agg(max_by("values", "stg_row_id").alias("latest"))
        .select("latest.*")
        .join(existing_keys_df, VERSION_KEY, "left")
        .fillna({"outcome": "inserted"})
    )


@stage("merge account changes")
def merge_account_changes(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert staged string-typed rows by account and start date, and quarantine invalid rows.

    The valid row with the highest ``stg_row_id`` overwrites all existing rows with the same version
    key, even where its values are null, so the merge is idempotent. Returns the account table with
    each row's ``outcome``: ``updated``, ``inserted`` or ``kept``.
    """
    with (
        warehouse.rewrite_batch(ACCOUNTS) as batch,
        cached(validate_rows(staged, ACCOUNTS.fields)) as validated_df,
    ):
        changes_df = materialize(
            _get_latest_changes(validated_df, warehouse.read(ACCOUNTS))
        )
        invalid_df = (
            validated_df.filter(isnotnull("fault"))
            .selectExpr(
                "*", "fault.column_name AS error_column", "fault.reason AS error"
            )
            .join(
                warehouse.read(REJECTED_ACCOUNTS).select("stg_row_id"),
                "stg_row_id",
                "anti",
            )
        )
        batch(REJECTED_ACCOUNTS, invalid_df)
        unchanged_df = warehouse.read_with_origin(ACCOUNTS).join(
            changes_df, VERSION_KEY, "anti"
        )
        batch.replace(
            ACCOUNTS, unchanged_df.unionByName(changes_df, allowMissingColumns=True)
        )
    return (
        warehouse.read(ACCOUNTS)
        .join(changes_df.select(*VERSION_KEY, "outcome"), VERSION_KEY, "left")
        .select(*ACCOUNTS.columns, coalesce("outcome", lit("kept")).alias("outcome"))
    )
