"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates are pruned in four steps, none of which introduces false negatives:

1. Documents with identical shingle sets are deduplicated, using the minimum id as representative.
2. A document is pruned if too many of its shingles occur in no other document.
3. Two similar sets share one of their rarest shingles (prefix filtering). Each such shingle maps to
   a *block*, keyed by the minimum id of the documents containing it, so a set is in few blocks.
4. Blocks are partitioned into *tiles* of bounded size, and each tile is searched with DivideSkip.

Shingles are compared by 64-bit hashes.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from strongroom.llm.divide_skip import SetIndex
from strongroom.llm.ragged import RaggedArray
from strongroom.llm.shingles import (
    count_exclusive_shingles,
    summarize_shingle_set,
    shingle_array,
)
from strongroom.llm.tables import (
    broadcast_if_small,
    skew_safe_join,
    deduplicate_by_key,
    exclude_keys,
)
from strongroom.operators.components import connected_components
from strongroom.operators.skew import salted_join
from strongroom.runtime import materialize, get_shuffle_parallelism

_SHINGLES_PER_BUCKET = 2_000_000
# Fixed overhead per set, in shingles; this bounds the number of tiny sets in a tile.
_SET_WEIGHT = 100
_MIN_SETS_PER_SHARD = 64


class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``key`` is an integer column. A task holds two shards, each of up to about ``shard_shingles``.

    Null, empty and blank texts have no shingles and never match. Texts are not truncated, and the
    threshold is inclusive. Rows with a null key are dropped, and duplicate keys are resolved by
    keeping the maximum text value. Other columns are ignored, and empty input produces empty
    results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        *,
        shard_shingles: int = 400_000,
        key: str = "doc_id",
        text: str = "text",
    ) -> None:
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        if width < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "width must be positive, and the threshold above 0 and at most 1"
            )
        self._key = key
        self._shard_shingles = shard_shingles
        texts = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
        texts = deduplicate_by_key(texts, "id")
        self._members = materialize(_assign_representatives(texts, width))
        self._sets = materialize(self._linkable_sets(texts, width))
        self._blocks = materialize(
            self._with_partners(materialize(self._block_members()))
        )

    def members(self) -> DataFrame:
        """Return each document's key, ``n_shingles`` and its shingle set's ``representative``."""
        result = self._members.select("id", "size", "representative")
        return result.toDF(self._key, "n_shingles", "representative")

    def components(self) -> DataFrame:
        """Return each document's key, ``n_shingles`` and ``component_id``.

        The component id is the minimum key in the connected component. The first pass searches each
        shard together with its block's pivot (the most typical set) and marks sets connected to the
        pivot as ``settled``. This resolves most of a large near-duplicate cluster in linear time.
        The second pass compares across shards only for the sets that remain unsettled.
        """
        blocks = materialize(self._block_summaries())
        first_pass = materialize(self._connected(self._shards(blocks)))
        multi_shard = skew_safe_join(
            first_pass, blocks.where("shards > 1"), ["block"], "left_semi"
        )
        second_pass = self._connected(self._tiles(multi_shard.drop("root").distinct()))
        components = connected_components(first_pass.union(second_pass), "id", "root")
        roots = materialize(
            components.select(col("node").alias("representative"), "root")
        )
        labelled = skew_safe_join(self._members, roots, ["representative"], "left")
        result = labelled.select("id", "size", coalesce("root", "representative"))
        return result.toDF(self._key, "n_shingles", "component_id")

    def links(self) -> DataFrame:
        """Return matching representatives (``left < right``) with ``overlap`` and ``jaccard``.

        The output can be quadratic in the number of near-duplicates; ``components`` avoids this.
        """
        threshold = self._threshold

        def find_similar_pairs(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            ids = tile["id"].to_numpy()
            sizes = tile["size"].to_numpy()
            index = SetIndex(
                RaggedArray.of_lists(tile["shingles"].combine_chunks()), threshold
            )
            matches = [
                (neighbour, query, overlap)
                for query in range(len(ids))
                for neighbour, overlap in index.search(query, np.arange(query))
            ]
            left, right, overlap = np.array(matches, np.int64).reshape(-1, 3).T
            jaccard = overlap / (sizes[left] + sizes[right] - overlap)
            columns = [ids[left], ids[right], overlap, jaccard]
            return pa.table(columns, ["left", "right", "overlap", "jaccard"])

        tiles = self._grouped(
            self._tiles(self._blocks.withColumn("settled", lit(False)))
        )
        schema = "left long, right long, overlap long, jaccard double"
        return tiles.applyInArrow(find_similar_pairs, schema).distinct()

    def _can_link(self, overlap: Column) -> Column:
        """Check whether a set of this ``size`` could reach the threshold with ``overlap``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * denominator >= col("size") * numerator

    def _linkable_sets(self, texts: DataFrame, width: int) -> DataFrame:
        total_shingles = self._members.agg(F.sum("size")).first()[0] or 0
        num_buckets = max(
            2 * get_shuffle_parallelism(texts.sparkSession),
            total_shingles // _SHINGLES_PER_BUCKET + 1,
        )
        with_counts = self._members.where("id = representative AND size > 0").join(
            count_exclusive_shingles(texts, width, num_buckets), "id", "left"
        )
        candidates = with_counts.where(
            self._can_link(col("size") - coalesce("private", lit(0)))
        )
        candidate_texts = texts.join(
            broadcast_if_small(materialize(candidates.select("id", "size"))), "id"
        )
        return candidate_texts.select(
            "id", "size", shingle_array(col("text"), width).alias("shingles")
        )

    def _block_members(self) -> DataFrame:
        """Assign sets to blocks by prefix shingle, returning ``(block, id, size, shared)``."""
        postings = self._sets.select("id", "size", explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("id").alias("block")
        )
        shared_postings = salted_join(
            postings, materialize(shingle_stats.where("holders > 1")), ["shingle"]
        )
        shingle_counts = (
            shared_postings.repartition("id")
            .groupBy("id", "size", "holders", "block")
            .count()
        )
        frequency_window = Window.partitionBy("id").orderBy(
            desc("holders"), desc("block")
        )
        # A pair's rarest shared shingle sorts last, so the running count there bounds the overlap.
        ranked = shingle_counts.withColumn(
            "shared", F.sum("count").over(frequency_window)
        )
        prefixes = ranked.where(self._can_link(col("shared")))
        return prefixes.groupBy("block", "id", "size").agg(
            F.max("shared").alias("shared")
        )

    def _with_partners(self, members: DataFrame) -> DataFrame:
        """Prune members whose overlap bound is too low to match even their block's smallest set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_sizes = members.groupBy("block").agg(F.min("size").alias("smallest"))
        scaled_min_overlap = (col("size") + col("smallest")) * numerator
        with_min_size = skew_safe_join(members, materialize(min_sizes), ["block"])
        return with_min_size.where(
            col("shared") * (numerator + denominator) >= scaled_min_overlap
        ).drop("smallest")

    def _block_summaries(self) -> DataFrame:
        """Return the shard count and pivot set of each block with at least two members."""
        blocks = self._blocks.groupBy("block").agg(
            count("*").alias("members"),
            self._shards_for(lit(True)).alias("shards"),
            max_by("id", struct(col("shared") / col("size"), "id")).alias("pivot"),
        )
        return blocks.where("members > 1").drop("members")

    def _shards(self, blocks: DataFrame) -> DataFrame:
        """Hash-partition each block, replicating its pivot to every shard as ``settled``."""
        members = skew_safe_join(self._blocks, blocks, ["block"])
        is_pivot = col("id") == col("pivot")
        num_shards = col("shards")
        tiles = when(is_pivot, sequence(lit(0), num_shards - 1)).otherwise(
            array(_assign_shard(num_shards))
        )
        return members.select(
            "block", "id", is_pivot.alias("settled"), tiles.alias("tiles")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Pair each shard of a block's unsettled sets with every other shard of the block."""
        is_settled = col("settled")
        unsettled_shards = col("loose")
        settled_shards = col("fixed")
        shard_counts = members.groupBy("block").agg(
            self._shards_for(~is_settled).alias("loose"),
            self._shards_for(is_settled).alias("fixed"),
        )
        shard = when(
            is_settled, unsettled_shards + _assign_shard(settled_shards)
        ).otherwise(_assign_shard(unsettled_shards))
        peers = sequence(
            lit(0),
            when(is_settled, unsettled_shards).otherwise(
                unsettled_shards + settled_shards
            )
            - 1,
        )
        peers = F.filter(
            peers,
            lambda peer: (peer != shard) | (unsettled_shards + settled_shards == 1),
        )
        tiles = transform(
            peers,
            lambda peer: greatest(shard, peer) * unsettled_shards + least(shard, peer),
        )
        with_counts = skew_safe_join(
            members, materialize(shard_counts.where(unsettled_shards > 0)), ["block"]
        )
        return with_counts.select("block", "id", "settled", tiles.alias("tiles"))

    def _shards_for(self, condition: Column) -> Column:
        """Return enough shards for the matching sets to fit and shard pairs to use all tasks."""
        weight = F.sum(when(condition, col("size") + _SET_WEIGHT).otherwise(0))
        num_sets = count_if(condition)
        num_tasks = get_shuffle_parallelism(self._sets.sparkSession)
        parallel_shards = least(
            ceil(num_sets / _MIN_SETS_PER_SHARD), lit(math.isqrt(num_tasks))
        )
        return least(
            num_sets, greatest(ceil(weight / self._shard_shingles), parallel_shards)
        )

    def _grouped(self, assignments: DataFrame) -> GroupedData:
        with_sets = assignments.join(self._sets, "id").withColumn(
            "tile", explode("tiles")
        )
        return with_sets.drop("tiles").groupBy("block", "tile")

    def _connected(self, assignments: DataFrame) -> DataFrame:
        """Return the ``root`` of each set's connected component within each tile."""
        threshold = self._threshold

        def find_local_components(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("settled", "descending"), ("id", "ascending")])
            index = SetIndex(
                RaggedArray.of_lists(tile["shingles"].combine_chunks()), threshold
            )
            roots = index.components(np.where(tile["settled"], 0, np.arange(len(tile))))
            new_columns = {"root": tile["id"].take(roots), "settled": roots == 0}
            return pa.table(
                {name: tile[name] for name in ("block", "id", "size")} | new_columns
            )

        schema = "block long, id long, size long, root long, settled boolean"
        return self._grouped(assignments).applyInArrow(find_local_components, schema)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum key in each near-duplicate cluster, with all its columns.

    Rows with a null key are dropped, and duplicate keys are resolved by keeping the maximum row.
    """
    docs = deduplicate_by_key(docs, key)
    components = JaccardJoin(docs, width, threshold, key=key, text=text).components()
    return exclude_keys(docs, components.where(col(key) != col("component_id")), key)


def _assign_representatives(texts: DataFrame, width: int) -> DataFrame:
    summaries = texts.select(
        "id", summarize_shingle_set(col("text"), width).alias("set")
    )
    summaries = materialize(summaries.select("id", "set.*"))
    digest_cols = ["size", "high", "low"]
    groups = summaries.where("size > 0").groupBy(*digest_cols)
    groups = groups.agg(F.min("id").alias("least"), count("*").alias("copies"))
    duplicates = materialize(groups.where("copies > 1").drop("copies"))
    representative = coalesce("least", "id").alias("representative")
    return skew_safe_join(summaries, duplicates, digest_cols, "left").select(
        "id", "size", representative
    )


def _assign_shard(num_shards: Column) -> Column:
    return pmod(xxhash64("id"), num_shards)
