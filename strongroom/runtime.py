"""Spark runtime utilities: size estimates, shared scratch space and parallel actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from strongroom.filesystem import TempDirectory

SLICE_ROWS_SETTING = "spark.strongroom.sliceRows"
# Snappy, the default, compresses tables of hashes and short strings poorly.
PARQUET_CODEC = "zstd"
_DEFAULT_SLICE_ROWS = 50_000
_SMALL_INPUT_SLICES = 3
# Typical ratio of Spark's schema-based row size estimate to the row's size in Parquet.
_COMPRESSION_RATIO = 4
_MAX_PARALLEL_ACTIONS = 16

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_slice_rows(spark: SparkSession) -> int:
    """Return the per-key row count below which splitting a key is not worth an extra pass."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks used for a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def is_small(df: DataFrame) -> bool:
    """Return whether each input is at most a few slices, so key skew cannot overload a task."""
    max_rows = _SMALL_INPUT_SLICES * get_slice_rows(df.sparkSession)
    return all(
        size * _COMPRESSION_RATIO <= max_rows * width
        for size, width in _estimate_input_sizes(df)
    )


def create_scratch_folder(spark: SparkSession) -> TempDirectory:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local master, whose tasks run in this very process, can do without that setting.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    return TempDirectory(spark, shared_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a shared scratch table that survives executor loss, and read it back.

    Unlike a checkpoint, a table supports column pruning and gives Spark size statistics.
    """
    return IterationCheckpointer().next(df)


class IterationCheckpointer:
    """Materializes each iteration's result as a scratch table, keeping only the latest."""

    def __init__(self) -> None:
        self._newest: TempDirectory | None = None

    def next(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous table, which ``df`` may read from."""
        temp_dir = create_scratch_folder(df.sparkSession)
        if (scope := _scope.get()) is not None:
            scope.callback(temp_dir.discard)
        path = f"{temp_dir.path}/rows"
        df.write.parquet(path, compression=PARQUET_CODEC)
        if self._newest is not None:
            self._newest.discard()
        self._newest = temp_dir
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough to recompute."""
    return df if is_small(df) else materialize(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit, so long jobs do not leak temporary files."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def run_in_parallel[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none is still writing when the
    caller regains control.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _estimate_input_sizes(df: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield each input table's size in bytes (very large if unknown) and default row width."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        yield int(str(leaf.stats().sizeInBytes())), max(1, leaf.schema().defaultSize())
