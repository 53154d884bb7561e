"""Dimension and fact tables built from the vault."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strongroom.model import AUDIT_COLUMNS, LOAD_TIME
from strongroom.operators.skew import salted_join

EFFECTIVE_TIME = "effective_dts"


def build_dimension(
    hub: DataFrame, current_versions: DataFrame, hash_key: str
) -> DataFrame:
    """Join each business key to its current attributes, effective from that version's load time."""
    joined = hub.drop(*AUDIT_COLUMNS).join(current_versions, hash_key)
    return joined.withColumnRenamed(LOAD_TIME, EFFECTIVE_TIME)


def build_fact(
    link: DataFrame,
    dimensions: Mapping[str, DataFrame],
    *,
    keyed_like: DataFrame | None = None
) -> DataFrame:
    """Build a fact table by joining a link to the table that each foreign key references.

    ``dimensions`` maps foreign keys to tables with one row per hash key: hubs or full dimensions.
    A link row is excluded until all the rows it references have been loaded. See ``salted_join``
    for ``keyed_like``.
    """
    sample_source = link if keyed_like is None else keyed_like
    fact = link.withColumnRenamed(LOAD_TIME, EFFECTIVE_TIME)
    for foreign_key, dimension in dimensions.items():
        attributes = dimension.drop(*AUDIT_COLUMNS, EFFECTIVE_TIME)
        fact = salted_join(fact, attributes, [foreign_key], keyed_like=sample_source)
    return fact
