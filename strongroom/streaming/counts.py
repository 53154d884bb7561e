"""A streaming report of link counts, grouped by the current labels of the link's members.

The report is maintained incrementally. Every intermediate result is a table of net counts, into
which a micro-batch merges only its signed delta, so state grows with the keys, not their history.
The delta propagates through one join per member type, using the rule

    delta(counts x labels) = count deltas x all labels + previous counts x label deltas

A label change contributes -1 for the old label and +1 for the new one, and a member that has not
arrived has no label, so label changes and late arrivals need no special handling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from strongroom.model import Link, Satellite
from strongroom.operators.raw_vault import get_current_versions
from strongroom.operators.relations import union_with_label
from strongroom.operators.skew import salted_join
from strongroom.plans.loading import (
    BUSINESS_VAULT_LAYER,
    MARTS_LAYER,
    Offer,
    load_vault,
)
from strongroom.runtime import run_in_parallel, materialize
from strongroom.sources.store import Run
from strongroom.streaming.sink import StoreSink

COUNT = "link_count"


@dataclass(frozen=True)
class Grouping:
    """The report ``columns`` that ``label`` derives from a satellite's current versions."""

    satellite: Satellite
    label: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.satellite.source_filter:
            raise ValueError(
                "without its source filter, a satellite's new rows may not be current"
            )


@dataclass(frozen=True)
class _IncrementalCounts:
    """The net counts before a micro-batch, if any, and the delta that the micro-batch adds."""

    earlier: DataFrame | None
    added: DataFrame

    def both(self, flag_column: str) -> DataFrame:
        """Union the previous counts and the delta, with ``flag_column`` true for delta rows."""
        dfs_by_flag = {False: self.earlier, True: self.added}
        return union_with_label(
            flag_column, {k: df for k, df in dfs_by_flag.items() if df is not None}
        )


def stream_link_counts(
    offers: Sequence[Offer],
    link: Link,
    groupings: Sequence[Grouping],
    name: str,
    sink: StoreSink,
) -> StreamingQuery:
    """Maintain the table ``name`` with the grouping columns and their ``link_count``.

    The offers must feed the link and the groupings' satellites. These may already exist, but from
    the first micro-batch onward only this stream may load them. Put the members with the most links
    last in ``groupings``: relabelling one then updates a few counts instead of all of its links.
    """

    def process_batch(run: Run, batch_offers: list[Offer]) -> None:
        added = load_vault(run, *batch_offers)
        if name not in run.before.tables:
            added = {table: run.after.read(table) for table in added}
            previous_links_df = None
        else:
            previous_links_df = _with_unit_count(
                run.before.read(link.name), link.foreign_keys
            )
        counts = _IncrementalCounts(
            previous_links_df, _with_unit_count(added[link.name], link.foreign_keys)
        )

        delta_tasks = (
            partial(_compute_label_deltas, run, name, g, added[g.satellite.name])
            for g in groupings
        )
        labels = dict(
            zip(groupings, run_in_parallel(run.spark, delta_tasks), strict=True)
        )
        # The report does not read the merged labels, so both can be updated in parallel.
        merge_tasks = (
            partial(_merge_counts, run, labels_table_name(name, g), labels[g].added)
            for g in groupings
        )
        run_in_parallel(
            run.spark, [partial(propagate_deltas, run, counts, labels), *merge_tasks]
        )

    def propagate_deltas(
        run: Run, counts: _IncrementalCounts, labels: dict[Grouping, _IncrementalCounts]
    ) -> None:
        grouping, *remaining = labels
        table = f"{name}_by_{grouping.satellite.name}" if remaining else name
        delta_df = materialize(
            _sum_net_counts(
                _compute_count_deltas(
                    counts, labels[grouping], grouping.satellite.hash_key
                )
            )
        )
        if not remaining:
            _merge_counts(run, table, delta_df, MARTS_LAYER)
            return
        counts, labels = _IncrementalCounts(run.before.find(table), delta_df), {
            g: labels[g] for g in remaining
        }
        tasks = [
            partial(propagate_deltas, run, counts, labels),
            partial(_merge_counts, run, table, delta_df),
        ]
        run_in_parallel(run.spark, tasks)

    return sink.start_offers(offers, process_batch)


def labels_table_name(report: str, grouping: Grouping) -> str:
    """Return the name of the table that holds each member's current label, one row per member."""
    return f"{report}_labels_of_{grouping.satellite.name}"


def _compute_label_deltas(
    run: Run, report: str, grouping: Grouping, versions_df: DataFrame
) -> _IncrementalCounts:
    """Return the stored labels and their deltas: +1 per new label and -1 per superseded label."""
    satellite = grouping.satellite
    table = labels_table_name(report, grouping)
    key = satellite.hash_key
    latest_df = grouping.label(
        get_current_versions(versions_df, key, satellite.hashdiff)
    )
    delta_df = _with_unit_count(latest_df, [key, *grouping.columns])
    if (previous_df := run.before.find(table)) is not None:
        superseded_df = previous_df.join(
            versions_df.select(key).distinct(), key, "left_semi"
        )
        delta_df = delta_df.unionByName(superseded_df.withColumn(COUNT, -col(COUNT)))
    return _IncrementalCounts(previous_df, materialize(_sum_net_counts(delta_df)))


def _compute_count_deltas(
    counts: _IncrementalCounts, labels: _IncrementalCounts, join_key: str
) -> DataFrame:
    """Return a micro-batch's count deltas, with ``join_key`` replaced by its label columns."""
    signs_df = labels.both("_is_moved").withColumnRenamed(COUNT, "_sign")
    joined_df = salted_join(counts.both("_is_new"), signs_df, [join_key]).where(
        "_is_new OR _is_moved"
    )
    signed_df = joined_df.withColumn(COUNT, col(COUNT) * col("_sign"))
    return signed_df.drop(join_key, "_sign", "_is_new", "_is_moved")


def _merge_counts(
    run: Run, table: str, added: DataFrame, layer: str = BUSINESS_VAULT_LAYER
) -> None:
    run.upsert(table, added, layer, added.drop(COUNT).columns, _sum_net_counts)


def _with_unit_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns, lit(1).alias(COUNT))


def _sum_net_counts(counts: DataFrame) -> DataFrame:
    group_columns = [column for column in counts.columns if column != COUNT]
    return (
        counts.groupBy(*group_columns)
        .agg(F.sum(COUNT).alias(COUNT))
        .where(col(COUNT) != 0)
    )
