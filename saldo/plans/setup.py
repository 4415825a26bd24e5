"""Create the warehouse tables, migrate existing data and report table statistics."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from saldo.plans.stages import stage
from saldo.session import run_concurrently
from saldo.sources.warehouse import Warehouse
from saldo.tables import CORE_TABLES, Table


@stage("create tables")
def create_tables(warehouse: Warehouse) -> None:
    """Create the detail, mart and audit layers and their ten tables if they do not exist."""
    warehouse.create(*CORE_TABLES)


@stage("move existing data in")
def move_in(warehouse: Warehouse, contents: Mapping[Table, DataFrame]) -> None:
    """Migrate rows that were loaded and audited elsewhere, unchanged and in one atomic batch."""
    warehouse.create(*contents)
    with warehouse.load_batch() as append:
        run_concurrently(
            warehouse.spark,
            *(partial(append, *table_and_df) for table_and_df in contents.items())
        )


def get_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return ``layer``, ``table_name``, ``column_count`` and ``row_count`` for each core table."""

    def get_table_stats(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(get_table_stats, CORE_TABLES))
