"""An index of strings that lasts: new batches of documents are checked against all earlier ones.

Each batch adds a level to the index: its texts as segments of strings with
one signature (see ``suffix_dedup``). A new batch is scanned against the
levels. Only segments whose signature it has too can hold one of its strings;
they go before its documents into the suffix arrays, which find the matches.
Levels of similar size are merged, so there are few of them, and a segment is
written anew a logarithmic number of times.

Levels are never changed once written. A small table per version names those
that count, so a batch that is stopped and run again finds the index as it
was before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.suffix_dedup import Segments, remove_repeated_strings
from tripstack.llm.tables import written
from tripstack.sources import files

LEVEL_SCHEMA = "signature long, text binary"
VERSION_SCHEMA = "batch string, place int, level string, segments long, version int"
#: Segments that a task hands over at a time.
SEGMENTS_PER_BATCH = 50_000


def _segments(docs: DataFrame, span: int) -> DataFrame:
    """Signature and bytes of all segments in a column ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Segments(pa.Table.from_batches([batch]), span)
            first = np.unique(found.content, return_index=True)[1]
            for at in range(0, len(first), SEGMENTS_PER_BATCH):
                own = first[at:at + SEGMENTS_PER_BATCH]
                size = found.count[own] + span - 1
                ends = np.concatenate([[0], np.cumsum(size)])
                place = np.repeat(found.start[own] - ends[:-1], size) + np.arange(ends[-1])
                texts = pa.Array.from_buffers(pa.binary(), len(own), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found.text[place])])
                yield pa.RecordBatch.from_arrays([pa.array(found.signature[own].view(np.int64)), texts], ["signature", "text"])

    return docs.mapInArrow(cut, LEVEL_SCHEMA)


class StringIndex:
    """The strings of ``span`` bytes in all batches added so far, kept in ``folder``.

    The folder must be one that all executors reach, and take one batch at a
    time; of two writers the second fails.
    """

    def __init__(self, spark: SparkSession, folder: str, span: int = 100):
        self.spark, self.folder, self.span = spark, folder.rstrip("/"), span

    def _versions(self) -> list[tuple[str, list[tuple[str, int]]]]:
        """Per version, oldest first, the batch that made it and its levels with their sizes."""
        path = f"{self.folder}/versions"
        done = [int(name.split("=")[1]) for name in files.list_names(self.spark, path)
                if files.exists(self.spark, f"{path}/{name}/_SUCCESS")]
        if not done:
            return []
        rows = self.spark.read.schema(VERSION_SCHEMA).parquet(path).where(F.col("version").isin(done)).collect()
        found: dict[int, tuple[str, list[tuple[str, int]]]] = {}
        for row in sorted(rows, key=lambda r: (r.version, r.place)):
            found.setdefault(row.version, (row.batch, []))[1].append((row.level, row.segments))
        return list(found.values())

    def levels(self) -> list[int]:
        """Segments in each level, oldest first."""
        versions = self._versions()
        return [size for _, size in versions[-1][1]] if versions else []

    def _level(self, name: str) -> DataFrame:
        return self.spark.read.schema(LEVEL_SCHEMA).parquet(f"{self.folder}/levels/{name}")

    def add(self, docs: DataFrame, batch: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """The documents without strings that an earlier batch or an earlier document of this one holds.

        Adds the documents to the index. Result and columns are those of
        ``remove_repeated_strings`` over all batches together, for this
        batch's rows. ``batch`` names it: adding it again gives the same
        result and leaves the index as it is. Ids must not be negative.
        """
        versions = self._versions()
        names = [name for name, _ in versions]
        known = batch in names
        levels = (versions[names.index(batch) - 1][1] if names.index(batch) else []) if known else (
            versions[-1][1] if versions else [])
        own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
        own = own.withColumn("doc_id", F.when(F.col("doc_id") < 0, F.raise_error(F.lit("negative document id")))
                             .otherwise(F.col("doc_id")))
        segments = written(_segments(own.select("text"), self.span), "string-segments")
        if not known:
            self._store(segments, levels, batch)
        if not levels:
            return remove_repeated_strings(own, self.span)
        earlier = reduce(DataFrame.union, [self._level(name) for name, _ in levels])
        shared = earlier.join(segments.select("signature").distinct(), "signature", "left_semi").select("text").distinct()
        before_all = F.xxhash64("text").bitwiseOR(F.lit(-2**63))
        together = written(shared.select(before_all.alias("doc_id"), "text").union(own), "string-candidates")
        return remove_repeated_strings(together, self.span).where("doc_id >= 0 OR doc_id IS NULL")

    def _store(self, segments: DataFrame, levels: list[tuple[str, int]], batch: str) -> None:
        """Write the batch as a level, merged with all levels that aren't at least twice as large."""
        taken = [int(name.split("=")[1]) for name in files.list_names(self.spark, f"{self.folder}/versions")]
        levels, size, parts = list(levels), segments.count(), [segments]
        while levels and levels[-1][1] < 2 * size:
            name, more = levels.pop()
            size += more
            parts.append(self._level(name))
        name = uuid.uuid4().hex
        reduce(DataFrame.union, parts).distinct().write.parquet(f"{self.folder}/levels/{name}")
        levels.append((name, self._level(name).count()))
        rows = [(batch, place, level, count) for place, (level, count) in enumerate(levels)]
        (self.spark.createDataFrame(rows, "batch string, place int, level string, segments long").coalesce(1)
         .write.parquet(f"{self.folder}/versions/version={max(taken, default=-1) + 1}"))
