"""Reading Arrow text columns in bounded slices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1_000_000
BATCH_BYTES = "4m"


def use_small_batches(spark: SparkSession) -> None:
    """From now on, let the session hand texts to Python in batches of about 4 MB instead of 64 MB.

    Every worker and every Arrow buffer holds a few such batches at a time.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive pieces of a text column of about ``slice_bytes`` each; one longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(column):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + slice_bytes, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each text begins (one more entry than texts).

    NULL texts count as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]
