"""Connected components over nodes of any orderable type, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from strongroom.operators.skew import salted_join
from strongroom.runtime import IterationCheckpointer


def find_component_roots(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's minimum.

    Large-star and small-star steps alternate until the graph is a forest of stars (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The number of iterations is logarithmic
    in the length of the longest chain. A node's neighbours are only ever aggregated to their
    minimum, and joins salt skewed nodes. Each step is checkpointed to shared storage, so recovering
    from executor loss is cheap. Self-loops and edges with a null endpoint are ignored.
    """
    checkpointer = IterationCheckpointer()
    pairs = edges.where(col(source) != col(target))
    pairs = pairs.select(greatest(source, target), least(source, target))
    pairs = checkpointer.next(pairs.toDF("node", "root").distinct())
    while not _is_star_forest(pairs):
        pairs = checkpointer.next(_small_star(checkpointer.next(_large_star(pairs))))
    return pairs


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = pairs.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = salted_join(pairs, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = pairs.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        salted_join(pairs, min_neighbours, ["node"])
        .select(child, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = pairs.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").count() == 0
