"""Cast string columns to a table's declared schema and report validation errors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, raise_error, when

from saldo.functions.values import parse_value
from saldo.tables import Field

NO_ERROR_SQL = "CAST(NULL AS struct<column_name: string, reason: string>)"


def build_error_sql(column_name: str | None, reason: str) -> str:
    """Build SQL for a column-level error, or a record-level one if ``column_name`` is ``None``."""
    name_sql = "string(NULL)" if column_name is None else f"'{column_name}'"
    return f"struct({name_sql} AS column_name, '{reason}' AS reason)"


def build_typed_values_sql(raw_exprs: Mapping[Field, str]) -> str:
    """Build SQL for a struct of typed field values, with nulls for empty or malformed input."""
    typed_exprs = (
        f"{parse_value(raw_expr, field.type)} AS {field.name}"
        for field, raw_expr in raw_exprs.items()
    )
    return f"struct({', '.join(typed_exprs)})"


def build_first_error_sql(raw_exprs: Mapping[Field, str], values_col: str) -> str:
    """Build SQL for the first ``malformed``, ``missing`` or ``too_long`` field error, if any."""
    checks = []
    for field, raw_expr in raw_exprs.items():
        typed_expr = f"{values_col}.{field.name}"
        if field.type != "string":
            checks.append(
                (f"{typed_expr} IS NULL AND {raw_expr} != ''", field.name, "malformed")
            )
        if field.required:
            checks.append((f"{typed_expr} IS NULL", field.name, "missing"))
        if field.max_length is not None:
            checks.append(
                (f"length({typed_expr}) > {field.max_length}", field.name, "too_long")
            )
    cases = (
        f"WHEN {condition} THEN {build_error_sql(name, reason)}"
        for condition, name, reason in checks
    )
    return f"CASE {' '.join(cases)} END" if checks else NO_ERROR_SQL


def validate_rows(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse string columns into a typed ``values`` struct and record the first error in ``fault``.

    Empty strings and fields with no matching column are treated as null.
    """
    raw_exprs = {
        field: field.name if field.name in df.columns else "string(NULL)"
        for field in fields
    }
    typed_df = df.withColumn("values", expr(build_typed_values_sql(raw_exprs)))
    return typed_df.withColumn(
        "fault", expr(build_first_error_sql(raw_exprs, "values"))
    )


def get_values_or_fail(validated_df: DataFrame, source: str) -> DataFrame:
    """Select the typed columns from the output of :func:`validate_rows`.

    Errors are raised lazily: an invalid row fails whichever job reads it.
    """
    error_message = concat_ws(
        " ", lit(f"{source} rejected:"), "fault.reason", "fault.column_name"
    )
    values = when(isnull("fault"), col("values")).otherwise(raise_error(error_message))
    return validated_df.select(values.alias("values")).select("values.*")


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the string columns in ``fields`` to their declared types and pass the rest through.

    Invalid rows have nulls in all ``fields`` and their first error in ``error_column`` and ``error``.
    """
    field_names = [field.name for field in fields]
    return (
        validate_rows(df, fields)
        .withColumn("values", when(isnull("fault"), col("values")))
        .select(
            *(name for name in df.columns if name not in field_names),
            "values.*",
            col("fault.column_name").alias("error_column"),
            col("fault.reason").alias("error"),
        )
    )
