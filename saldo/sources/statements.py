"""Run user-supplied SQL against the tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_statement(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    params: Mapping[str, Any] | Sequence[Any] = (),
) -> DataFrame:
    """Register ``tables`` as temporary views and run a parameterized SQL statement.

    ``params`` binds ``:name`` markers if it is a mapping and ``?`` markers if it is a sequence.
    Spark binds the values as typed literals, which prevents SQL injection.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(
        statement, args=dict(params) if isinstance(params, Mapping) else list(params)
    )
