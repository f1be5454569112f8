"""Exact top-k search by inner product, as tiled matrix products.

Queries and candidates are packed into blocks. Every query block meets every
candidate shard once: one matrix product per tile, of which each query keeps
its k best. These lists are then merged in a tree, so no task ever sees all
lists of a query when there are many shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripstack.session import checkpointed

QUERY_BLOCK = 1024
SHARD = 8192
MERGE_FAN_IN = 32


def quantized(vector: Column | str, scale: int) -> Column:
    """floor(scale * x) for every component, as long; NULL if the vector or a component is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def _packed(vectors: DataFrame, rows: int, parts: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors by ascending id: block, width, ids, components."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                piece = batch.slice(start, rows)
                lists = piece.column(1)
                sizes = lists.value_lengths().to_numpy()
                block = np.zeros((len(piece), sizes.max()), np.int64)
                block[np.arange(block.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"width": pa.array([block.shape[1]], pa.int32()),
                                                  "ids": [piece.column(0).to_numpy().tobytes()],
                                                  "components": [block.tobytes()]})

    ordered = vectors.repartition(parts).sortWithinPartitions("id")
    return ordered.mapInArrow(pack, "width int, ids binary, components binary")


def _product(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact inner products. Doubles hold integers up to 2^53; beyond that Python's own integers are used."""
    width = min(queries.shape[1], shard.shape[1])
    queries, shard = queries[:, :width], shard[:, :width]
    if width == 0:
        return np.zeros((len(queries), len(shard)))
    largest = float(np.abs(queries.astype(float)).max()) * float(np.abs(shard.astype(float)).max()) * width
    kind = np.float64 if largest < 2 ** 53 else object
    return queries.astype(kind) @ shard.astype(kind).T


def _best(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest scores, ties to the smaller column; ``own`` marks cells to skip."""
    scores = np.where(own, -np.inf, scores)
    limit = np.partition(scores, -k, axis=1)[:, -k] if k < scores.shape[1] else np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= limit[:, None]) & ~own)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both tables have columns ``id`` (long) and ``vector`` (array of long).
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Candidates with the query's own id are skipped, rows whose vector
    is NULL take no part, and missing components of a shorter vector count as
    0. Queries without candidates return no row.
    """
    queries, candidates = (t.select("id", "vector").dropna() for t in (queries, candidates))
    shards = max(1, -(-candidates.count() // SHARD))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    left = _packed(queries, QUERY_BLOCK, blocks).select(*[F.col(c).alias(f"query_{c}") for c in ("width", "ids", "components")])
    right = _packed(candidates, SHARD, shards).withColumn("shard", F.spark_partition_id())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                asked, found = (np.frombuffer(tile[name], np.int64) for name in ("query_ids", "ids"))
                scores = _product(np.frombuffer(tile["query_components"], np.int64).reshape(-1, tile["query_width"]),
                                  np.frombuffer(tile["components"], np.int64).reshape(-1, tile["width"]))
                row, column = _best(scores, asked[:, None] == found, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[row]), pa.array(found[column]), pa.array(scores[row, column].astype(np.int64)),
                     pa.array(np.full(len(row), tile["shard"], np.int64))], names=["query_id", "vec_id", "score", "shard"])

    tiles = left.transform(checkpointed).crossJoin(right.transform(checkpointed))
    lists = tiles.mapInArrow(search, "query_id long, vec_id long, score long, shard long")
    best_first = [F.desc("score"), F.asc("vec_id")]
    while shards > MERGE_FAN_IN:
        lists = lists.withColumn("shard", F.floor(F.col("shard") / MERGE_FAN_IN))
        within = W.partitionBy("query_id", "shard").orderBy(*best_first)
        lists = lists.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= k).drop("rank")
        shards = -(-shards // MERGE_FAN_IN)
    ranked = lists.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(*best_first)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
