"""Money flow graph analytics, where each posting is an edge from its debit to its credit account.

Every iteration ends in a reliable checkpoint, which truncates lineage and limits recomputation
after executor loss to one step. Edges of high-degree accounts are salted, and no step collects an
account's adjacency list.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from saldo.functions.amounts import convert_to_roubles
from saldo.operators.rates import with_rate
from saldo.operators.skew import HotKeys
from saldo.session import cached, materialize
from saldo.sources.ledger import Ledger


def _build_edges(postings: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return postings.select(
        col("debet_account_rk").alias("payer"),
        col("credit_account_rk").alias("payee"),
        *extra_columns,
    )


def _checkpoint_with_metric(df: DataFrame, metric: Column):
    """Checkpoint ``df`` and return it with an aggregate metric observed in the same pass."""
    observation = Observation()
    df = materialize(df.observe(observation, metric.alias("metric")))
    return df, observation.get["metric"]


@contextmanager
def _prepare_edge_join(
    links: DataFrame, hot: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the edges partitioned by salted payer; yield a function that joins payers to them."""
    salted_edges = hot.scatter(links, "payer", "payee")
    with cached(
        salted_edges.repartition(hot.tasks, "payer", "salt")
    ) as partitioned_edges:
        yield lambda payers: partitioned_edges.join(
            hot.replicate(payers, "payer").hint("shuffle_hash"), ["payer", "salt"]
        )


def compute_pagerank(
    ledger: Ledger, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank ``score``, weighting edges by credit amount in roubles.

    Scores of dangling nodes (no outgoing payments) are redistributed uniformly, so scores sum to 1.
    """
    hot_keys = HotKeys.find(ledger.postings, "debet_account_rk")
    postings_with_rates = with_rate(ledger.postings, ledger.rates)
    weighted_edges = materialize(
        _build_edges(
            postings_with_rates, convert_to_roubles("credit_amount").alias("weight")
        )
        .filter("payer != payee AND weight > 0")
        .groupBy("payer", "payee")
        .agg(F.sum("weight").alias("weight"))
    )
    accounts, num_accounts = _checkpoint_with_metric(
        weighted_edges.selectExpr(
            "stack(2, payer, weight, payee, NULL) AS (payer, weight)"
        )
        .groupBy("payer")
        .agg(F.sum("weight").alias("paid"), lit(0.0).alias("received")),
        count("*"),
    )
    # Score = incoming contributions + a uniform share of the teleport and dangling-node mass.
    base_score = 1 / max(num_accounts, 1)
    with _prepare_edge_join(weighted_edges, hot_keys) as join_edges:
        for _ in range(iterations if num_accounts else 0):
            score_per_rouble = (col("received") + base_score) * damping / col("paid")
            contributions = join_edges(
                accounts.select("payer", score_per_rouble.alias("per_rouble"))
            ).selectExpr(
                "payee AS payer", "NULL AS paid", "weight * per_rouble AS received"
            )
            accounts, total_received = _checkpoint_with_metric(
                accounts.withColumn("received", lit(0.0))
                .unionByName(contributions)
                .groupBy("payer")
                .agg(F.max("paid").alias("paid"), F.sum("received").alias("received")),
                F.sum("received"),
            )
            base_score = (1 - total_received) / num_accounts
    return accounts.select(
        col("payer").alias("account_rk"), (col("received") + base_score).alias("score")
    )


def trace_funds_from_unknown_accounts(ledger: Ledger, max_hops: int = 4) -> DataFrame:
    """Return the known accounts reachable from unknown accounts via postings in date order.

    ``min_hops`` is the length of the shortest such path, and ``first_reached`` is the earliest
    arrival date on any path. Each hop keeps only the earliest arrival per account, since any path
    that continues from a later arrival can also continue from the earliest.
    """
    known_accounts = ledger.accounts.select(col("account_rk").alias("payer")).distinct()
    edges = _build_edges(
        ledger.postings.filter("credit_amount > 0"), "oper_date"
    ).filter("payer != payee")
    hot_keys = HotKeys.find(edges, "payer")
    unknown_payers = (
        edges.select("payer").distinct().join(known_accounts, "payer", "anti")
    )
    frontier = unknown_payers.withColumn("since", lit(None).cast("date"))
    hop_results = []
    with _prepare_edge_join(edges.distinct(), hot_keys) as join_edges:
        for hop in range(1, max_hops + 1):
            frontier = materialize(
                join_edges(frontier)
                .filter("since IS NULL OR since <= oper_date")
                .groupBy(col("payee").alias("payer"))
                .agg(F.min("oper_date").alias("since"))
            )
            hop_results.append(frontier.withColumn("hops", lit(hop)))
    return (
        reduce(DataFrame.union, hop_results)
        .groupBy("payer")
        .agg(F.min("hops").alias("min_hops"), F.min("since").alias("first_reached"))
        .join(known_accounts, "payer")
        .withColumnRenamed("payer", "account_rk")
    )
