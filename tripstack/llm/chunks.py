"""Looking for repeats across a corpus without gathering the rows of any key.

Documents are dealt to chunks of bounded size. A chunk sends each of its keys
once, whatever the number of rows behind it, to the bucket that the key
belongs to; buckets answer the chunks. So a key that a third of all rows
share costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8_000_000
KEYS = "bucket int, chunk int, keys binary"


def chunk_count(docs: DataFrame, text: str) -> int:
    """So many chunks that each holds about ``CHUNK_BYTES`` of text, and that every partition gets one."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(-(-size // CHUNK_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_chunks(docs: DataFrame, doc_id: str, text: str, chunks: int) -> DataFrame:
    """Columns chunk, doc_id and text. Rows with the same doc_id share a chunk."""
    return docs.select(F.pmod(F.xxhash64(doc_id), F.lit(chunks)).cast("int").alias("chunk"),
                       F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))


def in_order(docs: pa.Table) -> pa.Table:
    """A chunk's documents by doc_id (NULL last), then text."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket numbers and the places of their keys, in order."""
    bucket = (keys >> np.uint64(24)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(buckets)))
    for start, end in zip(starts, [*starts[1:], len(order)]):
        yield int(bucket[order[start]]), order[start:end]


def binaries(rows: pa.Table, name: str, dtype: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype) for x in rows.column(name).drop_null().to_pylist()]


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the stretches."""
    change = np.bincount(np.minimum(start, size), minlength=size + 1) - np.bincount(np.minimum(end, size), minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def sent_keys(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """One row (KEYS) per bucket with the distinct keys of a chunk."""
    keys = np.unique(keys)
    rows = [(bucket, keys[at].tobytes()) for bucket, at in by_bucket(keys, buckets)]
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "chunk": pa.array([chunk] * len(rows), pa.int32()),
                     "keys": pa.array([r[1] for r in rows], pa.binary())})


def shared_keys(sent: DataFrame) -> DataFrame:
    """For every chunk, which of the keys it sent other chunks sent too: rows (chunk, keys)."""
    def answer(rows: pa.Table) -> pa.Table:
        keys = binaries(rows, "keys")
        ordered = np.sort(np.concatenate(keys))
        shared = ordered[1:][ordered[1:] == ordered[:-1]]
        found = [own[is_in(own, shared)].tobytes() for own in keys]
        return pa.table({"chunk": rows.column("chunk"), "keys": pa.array(found, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(answer, "chunk int, keys binary").where("octet_length(keys) > 0")
