"""Find connected components in graphs of integer keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from strongroom.operators.skew import salted_join
from strongroom.runtime import IterationCheckpointer, materialize_if_large

_EDGES_PER_TASK = 500_000


def ties(memberships_df: DataFrame, member_col: str, token_col: str) -> DataFrame:
    """Return the rows whose token has multiple members, with the smallest member as ``anchor``.

    Linking each member to the anchor gives the same components as linking every pair, but needs
    only one edge per member regardless of how many share the token.
    """
    memberships_df = materialize_if_large(memberships_df)
    bounds = [F.min(member_col).alias("anchor"), F.max(member_col).alias("_last")]
    shared_tokens_df = (
        memberships_df.groupBy(token_col)
        .agg(*bounds)
        .where(col("anchor") < col("_last"))
    )
    return salted_join(memberships_df, shared_tokens_df.drop("_last"), [token_col])


def connected_components(
    edges_df: DataFrame,
    source_col: str,
    target_col: str,
    edges_per_task: int = _EDGES_PER_TASK,
) -> DataFrame:
    """Label each non-isolated ``node`` with its component's ``root`` (min node) and ``group_size``.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), whose iteration count is logarithmic in the longest path. The small-star
    step is extended to contract all components within a partition, which saves most iterations.
    There is one partition per ``edges_per_task`` edges, and a task that receives many more
    processes them in chunks. Each iteration replaces the previous checkpoint in shared storage,
    which truncates lineage and tolerates executor loss.
    """
    pairs_df = edges_df.select(
        col(source_col).cast("bigint"), col(target_col).cast("bigint")
    )
    checkpointer = IterationCheckpointer()
    pairs_df = checkpointer.next(
        pairs_df.toDF("node", "root").where(col("node") != col("root"))
    )
    num_partitions = pairs_df.count() // edges_per_task + 1
    while True:
        # The first contraction leaves each task with one edge per node, which prevents hot keys.
        by_node_df = _contract_partitions(pairs_df, edges_per_task).repartition(
            num_partitions, "node"
        )
        stars_df = checkpointer.next(
            _contract_partitions(
                by_node_df.sortWithinPartitions("node"), edges_per_task
            )
        )
        members_df = stars_df.select(
            explode(array("node", "root")).alias("node"), "root"
        )
        roots_df = members_df.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("_max")
        )
        if roots_df.where(col("root") != col("_max")).isEmpty():
            break
        pairs_df = _large_star(stars_df)
    components_df = roots_df.drop("_max")
    sizes_df = components_df.groupBy("root").agg(count("*").alias("group_size"))
    return salted_join(components_df, sizes_df, ["root"], keyed_like=stars_df).select(
        "node", "root", "group_size"
    )


def _large_star(stars_df: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each edge to its root's own minimum root, if any."""
    min_roots_df = stars_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("_above")
    )
    joined_df = salted_join(stars_df, min_roots_df, ["root"], "left")
    return joined_df.select("node", coalesce("_above", "root").alias("root"))


def _contract_partitions(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each partition's edges with one edge per node to its smallest reachable node."""

    # Nested so they are pickled by value and executors do not need this package installed.
    def contract_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        nodes, indices = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        left, right = indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (is_unmerged := left != right).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
            left, right = parent[left], parent[right]
        is_child = parent != np.arange(len(nodes))
        return pa.record_batch(
            {"node": nodes[is_child], "root": nodes[parent[is_child]]}
        )

    def contract_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays: list[np.ndarray] = []
        for batch in batches:
            edge_arrays.append(
                np.stack([column.to_numpy() for column in batch.columns])
            )
            if sum(edges.shape[1] for edges in edge_arrays) >= 2 * edges_per_task:
                yield contract_edges(edge_arrays)
                edge_arrays = []
        if edge_arrays:
            yield contract_edges(edge_arrays)

    return edges_df.mapInArrow(contract_in_chunks, "node bigint, root bigint")
