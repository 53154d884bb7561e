"""Maintain materialized dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, nullif, struct

from strongroom.plans.loading import MARTS_LAYER
from strongroom.runtime import materialize, scratch_scope
from strongroom.sources.store import Run


def merge_dimension(run: Run, table_name: str, updates: DataFrame, key: str) -> None:
    """Upsert ``updates`` into a dimension, fully overwriting existing members and never deleting.

    The table also records each member's ``inserted_run`` and, once a later run has overwritten it,
    its ``updated_run``.
    """
    attributes = [column for column in updates.columns if column != key]
    last_modified_run = coalesce("updated_run", "inserted_run")

    def get_latest_records(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(key).agg(
            max_by(struct(*attributes), last_modified_run).alias("_member"),
            F.min("inserted_run").alias("inserted_run"),
            F.max(last_modified_run).alias("_last_run"),
        )
        updated_run = nullif("_last_run", "inserted_run").alias("updated_run")
        return merged_df.select(key, "_member.*", "inserted_run", updated_run)

    audit_cols = {"inserted_run": lit(run.number), "updated_run": lit(None).cast("int")}
    with scratch_scope():
        run.upsert(
            table_name,
            materialize(updates.withColumns(audit_cols)),
            MARTS_LAYER,
            [key],
            get_latest_records,
        )
