"""Data integrity tests generated from a vault's table definitions."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from strongroom.model import Link, RawTable, Satellite
from strongroom.operators import quality
from strongroom.operators.quality import DataTest

WHOLE_ROW = "*"


def primary_key_tests(relation: str, df: DataFrame, column: str) -> Iterator[DataTest]:
    """Yield the uniqueness and not-null tests for a primary key column."""
    candidates = quality.find_duplicate_candidates(df, [column])
    yield DataTest(relation, column, "unique", quality.unique(candidates, column))
    yield DataTest(relation, column, "not_null", quality.not_null(df, column))


def foreign_key_test(
    relation: str, df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataTest:
    """Build a test that every non-null value of a column exists in the parent table."""
    orphans = quality.relationships(df, column, parent_df, parent_column)
    return DataTest(relation, column, "relationships", orphans)


def structure_tests(vault: Mapping[RawTable, DataFrame]) -> Iterator[DataTest]:
    """Yield tests for hub and link primary keys, referential integrity and duplicate versions."""
    tables_by_name = {table.name: table for table in vault}
    satellites = {
        table: df for table, df in vault.items() if isinstance(table, Satellite)
    }
    for table, df in vault.items():
        if isinstance(table, Satellite):
            parents = [table.parent]
        else:
            parents = table.hubs if isinstance(table, Link) else []
            yield from primary_key_tests(table.name, df, table.hash_key)
        for parent in parents:
            foreign_key = parent.hash_key
            parent_table = tables_by_name[parent.name]
            yield DataTest(
                table.name, foreign_key, "not_null", quality.not_null(df, foreign_key)
            )
            yield foreign_key_test(
                table.name, df, foreign_key, vault[parent_table], parent_table.hash_key
            )
    if satellites:
        candidates = {
            table: quality.find_duplicate_candidates(
                versions, [table.hash_key, table.hashdiff]
            )
            for table, versions in satellites.items()
        }
        duplicates = quality.duplicate_hashdiffs(candidates)
        yield DataTest("satellites", WHOLE_ROW, "duplicate_hashdiff", duplicates)
