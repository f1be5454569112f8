"""Near duplicates by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits; bit i is 1 if bit i is set in more than half of
the text's shingle hashes. To find all pairs within ``radius`` differing
bits, every bit position gets a nonzero label of radius + 1 bits, and each
nonzero vector v of that length makes a table whose mask keeps the positions
with an odd number of common bits of label and v. The labels of at most
``radius`` differing positions can't span the whole space, so some v is
orthogonal to all of them: that table's mask hides every difference and both
fingerprints meet in one bucket. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.components import connected_components
from tripstack.session import checkpointed

HASH_SEED = 42
SMALL_BUCKET = 8


def covering_masks(radius: int) -> list[int]:
    """The 2^(radius + 1) - 1 masks, as signed 64-bit numbers."""
    count = 2 ** (radius + 1) - 1
    masks = [sum(1 << i for i in range(64) if ((i % count + 1) & v).bit_count() % 2) for v in range(1, count + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """64-bit fingerprint of each whole text over word shingles, A-Z lower-cased.

    A text with fewer words than a shingle is one shingle; NULL texts and
    texts without words get 0.
    """
    @F.arrow_udf("long")
    def prints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in column], pa.int64())

    return prints(F.col(text) if isinstance(text, str) else text)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and fingerprint (unsigned) arrays, cut only between buckets; rows arrive sorted by bucket."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        bucket, print_ = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if cut:
            held.append((bucket[:cut], print_[:cut]))
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        held.append((bucket[cut:], print_[cut:]))
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _links_in_bucket(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within one bucket: fewer links than fingerprints."""
    left, right, rest, reached = [], [], prints, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        near = np.bitwise_count(rest ^ one) <= radius
        if near.any():
            right.append(rest[near])
            left.append(np.full(len(right[-1]), one))
            reached.extend(right[-1])
            rest = rest[~near]
    none = prints[:0]
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct fingerprints. Links within a bucket
    are thinned to a spanning forest, so their number stays below the number
    of bucket entries whatever the bucket's size.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    name = prints.columns[0]
    entries = (prints.select(F.col(name).alias("print"), F.posexplode(masks).alias("table", "mask"))
               .select(F.xxhash64("table", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"), "print"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, own in _whole_buckets(batches):
            found = []
            edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
            sizes = np.repeat(np.diff(edges), np.diff(edges))
            small = sizes <= SMALL_BUCKET
            b, p = bucket[small], own[small]
            for step in range(1, SMALL_BUCKET):
                near = (b[step:] == b[:-step]) & (np.bitwise_count(p[step:] ^ p[:-step]) <= radius)
                found.append((p[:-step][near], p[step:][near]))
            for at in np.flatnonzero(np.diff(edges) > SMALL_BUCKET):
                found.append(_links_in_bucket(own[edges[at]:edges[at + 1]], radius))
            a, b = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (entries.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(links, "a long, b long").distinct())


def _with_roots(nodes: DataFrame, radius: int) -> DataFrame:
    """``nodes`` (one row per ``fingerprint``) with the ``root`` that all fingerprints of a group share."""
    roots = connected_components(near_links(nodes.select("fingerprint"), radius))
    return (nodes.join(roots, nodes.fingerprint == roots.node, "left")
            .select(*nodes.columns, F.coalesce("root", "fingerprint").alias("root")))


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group: the smallest doc_id, then the smallest hash of the text.

    Rows without a doc_id stay only where nobody in their group has one.
    Different texts with the same doc_id are judged by their texts alone.
    """
    rows = docs.withColumns({"_fingerprint": simhash(text, shingle_words),
                             "_row": F.monotonically_increasing_id()}).transform(checkpointed)
    order = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"),
                     F.xxhash64(text).alias("content"), F.col("_row").alias("row"))
    nodes = rows.groupBy(F.col("_fingerprint").alias("fingerprint")).agg(F.min(order).alias("best"))
    kept = _with_roots(nodes, radius).groupBy("root").agg(F.min("best").alias("best")).select(F.col("best.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``radius`` differing bits. Equal fingerprints are one node, so
    copies are never compared with each other; rows with the same doc_id are
    kept as they are. Texts without words all share fingerprint 0. Rows
    without a doc_id get a component like any other, and are its smallest id
    only if nobody in it has one (NULL).
    """
    prints = (docs.select(F.col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint"))
              .transform(checkpointed))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = _with_roots(nodes, radius)
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
