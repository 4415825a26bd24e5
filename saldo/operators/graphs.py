"""Connected components, computed by randomized graph contraction until no edges remain.

In each round, every node picks as its leader the first node of its neighbourhood under a new
pseudo-random ordering. This removes a roughly constant fraction of the nodes, so even a long chain
converges in a logarithmic number of rounds (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each task first reduces its own edges to a forest, which reduces shuffle
volume and eliminates most rounds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from saldo.operators.skew import ROWS_PER_TASK, join_salted
from saldo.session import Materializer

# Maximum number of edges buffered per task. Reducing them takes about 250 bytes per edge.
LINKS_PER_FOREST = 400_000


def _build_local_forests(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as ``edges``, without a shuffle.

    Within a task's buffer, each connected component is reduced to a star rooted at its
    minimum-hash node. The stars stay buffered and are reduced again with subsequent edges, then
    flushed once they alone take up more than half of ``LINKS_PER_FOREST``.
    """

    def reduce_to_stars(buffer):
        """Reduce edges to stars. Both use four-row arrays: the two endpoints, then their hashes."""
        endpoints, hashes = np.concatenate(buffer, axis=1).reshape(2, -1)
        hashes, first_idx, inverse_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        root = np.arange(len(first_idx))
        pairs = inverse_idx.reshape(2, -1)
        while pairs.size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            pairs = root[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        return np.stack([nodes, nodes[root], hashes, hashes[root]])

    def iter_forests(batches):
        buffer, free_slots = [], LINKS_PER_FOREST
        for batch in batches:
            while len(batch):
                chunk, batch = batch[:free_slots], batch[free_slots:]
                buffer.append(np.stack([column.to_numpy() for column in chunk.columns]))
                if free_slots := free_slots - len(chunk):
                    continue
                buffer = [reduce_to_stars(buffer)]
                free_slots = LINKS_PER_FOREST - buffer[0].shape[1]
                if 2 * free_slots < LINKS_PER_FOREST:
                    yield buffer.pop()
                    free_slots = LINKS_PER_FOREST
        if buffer:
            yield reduce_to_stars(buffer)

    def reduce_partition(batches):
        for forest in iter_forests(batches):
            yield pa.record_batch({"node": forest[0], "root": forest[1]})

    hashed_edges = edges.select(
        "*", *(xxhash64(lit(seed), endpoint) for endpoint in edges.columns)
    )
    return hashed_edges.mapInArrow(reduce_partition, "node bigint, root bigint")


def _contract_edges(forests: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the distinct edges between leaders, excluding self-loops."""
    # A root can be adjacent to most nodes, so deduplicate before joining on it to limit skew.
    return (
        forests.join(leaders, "node")
        .select("leader", "root")
        .distinct()
        .join(leaders.toDF("root", "other_leader"), "root")
        .filter("leader != other_leader")
        .selectExpr(
            "least(leader, other_leader) AS one",
            "greatest(leader, other_leader) AS other",
        )
        .distinct()
    )


def connected_components(
    edges: DataFrame, materializer: Materializer, seed: int = 0
) -> DataFrame:
    """Return ``(node, leader)`` for every node in ``edges``, which must have two integer columns.

    Two nodes share a leader if and only if they are in the same connected component. The result
    is a table written by ``materializer``.
    """
    forests = materializer(_build_local_forests(edges, seed))
    leader = min_by("root", xxhash64(lit(seed), "root")).alias("leader")
    leaders = materializer(forests.groupBy("node").agg(leader))
    contracted_edges = materializer(_contract_edges(forests, leaders))
    edge_count = contracted_edges.count()
    if not edge_count:
        return leaders
    final_leaders = connected_components(
        contracted_edges.coalesce(1 + edge_count // ROWS_PER_TASK),
        materializer,
        seed + 1,
    )
    # Salt the join because most nodes may share a single leader.
    joined_df = join_salted(
        leaders, final_leaders.toDF("leader", "last_leader"), ["leader"], "left"
    )
    return materializer(
        joined_df.select("node", coalesce("last_leader", "leader").alias("leader"))
    )
