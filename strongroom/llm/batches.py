"""Run vectorized functions on slices of a text column to bound per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DataType

from strongroom.llm.ragged import is_run_start, run_offsets, prefix_sums

MEGABYTE = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which matters in jobs where shuffles also
    fill the heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * MEGABYTE)


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each under ``target_size`` excluding its last row."""
    bounds = run_offsets(is_run_start(prefix_sums(sizes)[:-1] // target_size))
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def iter_text_slices(texts: pa.Array, target_bytes: int = MEGABYTE) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, without splitting any string."""
    return slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def sliced(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: DataType | str,
    target_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to a text column as a scalar Arrow UDF, passing nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_text_slices(texts, target_bytes)
            ]
        )

    return arrow_udf(apply, return_type)(null_to_empty(text))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))
