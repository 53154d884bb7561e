import pytest
from pyspark.sql.functions import col

from strongroom.llm.tables import (
    BROADCAST_ROWS_CONF,
    skew_safe_join,
    sample_labels,
    deduplicate_by_key,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    settings,
    table,
)
from tests.test_skew import (
    NO_COALESCE_CONF,
    largest_task_share,
    read_with_executor_loss,
)


@pytest.mark.parametrize(
    ("broadcast_rows", "is_salted"), [("3000", False), ("2999", True)]
)
def test_skew_safe_join_balances_hot_key_and_survives_executor_loss(
    spark, as_if_large, broadcast_rows, is_salted
):
    rows = [(key if key % 3 else 0, key) for key in range(3_000)]
    groups_df = spark.range(3_000).select(
        col("id").alias("group"), (-col("id")).alias("name")
    )
    with settings(NO_COALESCE_CONF | {BROADCAST_ROWS_CONF: broadcast_rows}):
        members_df = table("group long, id long", rows).repartition(32, "id")
        joined_df = skew_safe_join(members_df, groups_df, ["group"])
        assert ("_salt" in get_executed_plan(joined_df)) == is_salted
        assert largest_task_share(joined_df) < 0.12
        expected = [(group, key, -group) for group, key in rows]
        assert sorted(read_with_executor_loss(joined_df)) == sorted(expected)


def test_deduplicate_by_key_keeps_max_row_per_key():
    df = table(
        "key long, row string", [(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "c")]
    )
    assert_rows_equal(deduplicate_by_key(df, "key"), [(1, "b"), (2, None)])


def test_sample_labels_respects_limit_and_drops_conflicting_or_invalid_labels():
    rows = [(1, 0), (1, 0), (2, 1), (3, 0), (3, 1), (4, None), (5, 2), (None, 1)]
    labels_df = table("doc_id long, good int", rows)
    assert_rows_equal(sample_labels(labels_df, "doc_id", "good", 10), [(1, 0), (2, 1)])
    assert len(collect_rows(sample_labels(labels_df, "doc_id", "good", 1))) == 1
