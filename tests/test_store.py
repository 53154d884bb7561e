import shutil
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from strongroom.plans.dimensions import merge_dimension
from strongroom.runtime import (
    IterationCheckpointer,
    run_in_parallel,
    materialize,
    scratch_scope,
)
from strongroom.sources.store import MAX_PARTS, ConcurrentRunError, Store
from tests.support import assert_rows_equal, day, get_executed_plan, table


def make_id_table(*values):
    return table("id bigint", [(value,) for value in values])


def append(store, *values):
    with store.run() as run:
        run.append("numbers", make_id_table(*values), "raw")


def test_appends_record_run_number_and_earlier_snapshots_stay_readable(store):
    assert store.snapshot().find("numbers") is None
    append(store, 1)
    append(store)
    append(store, 2)
    assert_rows_equal(store.read("numbers", with_run_no=True), [(1, 1), (2, 3)])
    assert_rows_equal(store.snapshot(1).read("numbers"), [(1,)])
    assert_rows_equal(store.snapshot().appended("numbers", [2, 3]), [(2,)])


def test_run_publishes_nothing_when_last_write_fails(spark, store):
    append(store, 1)
    failing_df = spark.range(8).where(assert_true(col("id") < 7).isNull())
    with pytest.raises(SparkRuntimeException), store.run() as run:
        run.append("others", make_id_table(5), "raw")
        run.append("numbers", failing_df, "raw")
    assert list(store.snapshot().tables) == ["numbers"]
    append(store, 2)
    assert_rows_equal(store.read("numbers", with_run_no=True), [(1, 1), (2, 2)])


def test_publish_rejects_concurrent_writer(store):
    stale_run = store.begin()
    stale_run.append("numbers", make_id_table(9), "raw")
    append(store, 1)
    with pytest.raises(ConcurrentRunError):
        stale_run.publish()
    assert_rows_equal(store.read("numbers"), [(1,)])


def test_append_rejects_schema_mismatch_and_reserved_columns(store):
    append(store, 1)
    with pytest.raises(ValueError, match="cannot take"):
        store.begin().append("numbers", table("id string", []), "raw")
    with pytest.raises(ValueError, match="reserved"):
        store.begin().append("others", table("run_no int", []), "raw")


def test_replaced_rows_are_listed_as_superseded_but_not_removed(store):
    append(store, 1)
    with store.run() as run:
        run.replace("numbers", make_id_table(2), "raw")
    store.begin().append("numbers", make_id_table(3), "raw")
    (superseded_dir,) = map(Path, store.superseded_folders())
    assert superseded_dir.is_dir() and superseded_dir.name.startswith("0000000001-")
    assert_rows_equal(store.read("numbers"), [(2,)])


def test_compaction_preserves_rows_and_run_numbers(store):
    for value in (1, 2, 3):
        append(store, value)
    with store.run() as run:
        run.compact("numbers", since_run=2)
    snapshot = store.snapshot()
    assert len(snapshot.tables["numbers"].parts) == 2
    assert_rows_equal(
        snapshot.read("numbers", with_run_no=True), [(1, 1), (2, 2), (3, 3)]
    )
    assert_rows_equal(snapshot.appended("numbers", [3, 4]), [(3,)])


def test_part_count_is_bounded_and_empty_runs_add_no_parts(store):
    for value in range(1, 51):
        append(store, value)
        assert len(store.snapshot().tables["numbers"].parts) <= MAX_PARTS
    parts = store.snapshot().tables["numbers"].parts
    append(store)
    assert (store.snapshot().run_no, store.snapshot().tables["numbers"].parts) == (
        51,
        parts,
    )
    assert parts[0] == store.snapshot(1).tables["numbers"].parts[0]
    assert not list(Path(store.root).glob("raw/numbers/0000000051-*"))
    assert_rows_equal(
        store.read("numbers", with_run_no=True), [(n, n) for n in range(1, 51)]
    )


def test_read_days_prunes_daily_partitions(store):
    for day_numbers in ([1.5, 2.5, None], [], [2.75, 10.1]):
        with store.run() as run:
            events_df = table(
                "at timestamp_ntz", [(day(day_number),) for day_number in day_numbers]
            )
            run.append("events", events_df, "raw", day_of="at")
    with store.run() as run:
        run.compact("events")
    for snapshot in (store.snapshot(3), store.snapshot()):
        second_day_df = snapshot.read_days("events", day(2).date(), day(2).date())
        assert_rows_equal(second_day_df, [(day(2.5),), (day(2.75),)])
        assert "PartitionFilters: [isnotnull(stored_day" in get_executed_plan(
            second_day_df
        )
        assert (snapshot.read("events").count(), snapshot.last_day("events")) == (
            5,
            day(10).date(),
        )


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    append(store, 1)
    copied_store = Store(spark, str(shutil.copytree(store.root, tmp_path / "a copy")))
    assert_rows_equal(copied_store.read("numbers"), [(1,)])
    assert all("copy/raw" in path for path in copied_store.read("numbers").inputFiles())


def test_merge_rewrites_only_buckets_with_changed_members(store):
    def upsert_and_list_files(*rows):
        with store.run() as run:
            for _ in range(2):
                merge_dimension(run, "dim", table("id bigint, name string", rows), "id")
        return set(store.read("dim").inputFiles())

    first_files = upsert_and_list_files((1, "a"), (2, "b"))
    second_files = upsert_and_list_files((3, "c"))
    third_files = upsert_and_list_files((3, None), (4, "d"))
    assert first_files == second_files & third_files
    expected = [
        (1, "a", 1, None),
        (2, "b", 1, None),
        (3, None, 2, 3),
        (4, "d", 3, None),
    ]
    assert_rows_equal(store.read("dim"), expected)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (df,) = run_in_parallel(spark, [lambda: materialize(make_id_table(1))])
        scratch_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.exists()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_file.is_relative_to(checkpoint_dir)
    assert not scratch_file.exists()


def test_iteration_checkpointer_keeps_only_latest_checkpoint():
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.next(make_id_table(1))
    checkpoint_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert_rows_equal(checkpointer.next(first_df.union(first_df)), [(1,), (1,)])
    assert not checkpoint_file.exists()
