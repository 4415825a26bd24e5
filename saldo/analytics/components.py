"""Connected components of the graph of accounts linked by postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from saldo.operators.graphs import connected_components
from saldo.operators.skew import join_salted
from saldo.session import materialize, work_tables


def find_linked_accounts(postings: DataFrame) -> DataFrame:
    """Label each posted account with its component's size and lowest key (``component_rk``)."""
    edges = postings.select("debet_account_rk", "credit_account_rk")
    with work_tables(postings.sparkSession) as write_work_table:
        members = materialize(
            connected_components(edges, write_work_table).toDF("account_rk", "leader")
        )

    components = members.groupBy("leader").agg(
        F.min("account_rk").alias("component_rk"), count("*").alias("component_size")
    )
    # Salt the join: most accounts in a ledger belong to one component, which skews the key.
    return join_salted(members, components, ["leader"]).drop("leader")
