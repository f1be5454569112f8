"""A Merkle manifest: one root digest for a dataset, and per document the proof that it belongs to it.

Documents are the leaves of one tree per source, and the sources' roots those
of a last tree. Every inner node is the digest of up to 16 neighbours.

Digests move by time-forward processing: nodes are labelled from the leaves
up, a node's digest is a message to its parent, and a priority queue hands
messages over in the order of labels. A sweep in reverse hands each node's
proof, the way from it to the root, on to its children. Spark's shuffle is the
external part of the queue: it sorts the leaves and brings messages to blocks
of up to 256 nodes, which a task sweeps with a queue in memory. The blocks'
tops are the nodes of the next round, of which there are log256 of the largest
source's size. So the hottest source spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstack.llm.tables import written
from tripstack.session import checkpointed

FANOUT = 16
BLOCK = FANOUT ** 2
PROOF = "array<struct<before:string,after:string>>"
NODE = "tree string, place long, size long, digest string"


def record_digest(*values: Column | str) -> Column:
    """SHA-256 of a record in hex: each value as ``-`` if NULL, else its length in bytes, a colon and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in the order of their tree, and the tree's ``size``.

    Sorted partitions are counted, and rows add their place in the partition to
    the number of earlier ones; no tree is gathered.
    """
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).transform(checkpointed)
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    within = W.partitionBy(tree)
    parts = parts.select(tree, "part", (F.sum("n").over(within.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(within).alias("size"))
    return (ordered.join(written(parts, "merkle-parts"), [tree, "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def deliver(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """Each inner node's children's digests, by label (level, place), in the order in which nodes are done."""
    queue = [(1, at // FANOUT, at % FANOUT, digest) for at, digest in enumerate(digests)] if levels else []
    heapify(queue)
    received: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place, _, digest = heappop(queue)
        received.setdefault((level, place), []).append(digest)
        if level < levels and (not queue or queue[0][:2] != (level, place)):
            heappush(queue, (level + 1, place // FANOUT, place % FANOUT, joined(received[level, place])))
    return received


def joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def proofs(digests: list[str], levels: int, top: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of every node of a block whose top has the proof ``top``."""
    known = {(levels, 0): top}
    for (level, place), children in reversed(deliver(digests, levels).items()):
        for slot in range(len(children)):
            siblings = "".join(children[:slot]), "".join(children[slot + 1:])
            known[level - 1, place * FANOUT + slot] = [siblings, *known[level, place]]
    return [known[0, at] for at in range(len(digests))]


def _levels(rows: pa.Table) -> int:
    """How many levels of a block's tree are left: none for a tree's root, else as many as lead to it, at most two."""
    size = rows.column("size")[0].as_py()
    return (size > 1) + (size > FANOUT)


def _tops(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    digests, size = rows.column("digest").to_pylist(), rows.column("size")[0].as_py()
    top = joined(list(deliver(digests, _levels(rows)).values())[-1]) if size > 1 else digests[0]
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // BLOCK)], "digest": [top]})


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the heads of each round's blocks (NODE), down to one node per tree."""
    layers = [leaves]
    while (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = _blocks(layers[-1].select("tree", "place", "size", "digest"))
        layers.append(written(nodes.applyInArrow(_tops, NODE), "merkle-nodes"))
    return layers


def descend(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` and the further columns of ``tops``, which has a row per tree (at place 0)."""
    handed = tops.columns[3:]

    def hand_down(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        known = [(step["before"], step["after"]) for step in top.column("proof")[0].as_py()]
        found = proofs(rows.column("digest").to_pylist(), _levels(rows), known)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        rows = rows.append_column("proof", pa.array([[dict(zip(("before", "after"), step)) for step in own] for own in found], kind))
        for name in handed:
            rows = rows.append_column(name, pa.array([top.column(name)[0].as_py()] * len(rows), pa.string()))
        return rows

    found = tops
    for nodes in reversed(layers[:-1] or layers):
        schema = StructType([*nodes.schema, *found.select("proof", *handed).schema])
        found = found.select("tree", "place", "proof", *handed).groupBy("tree", "place")
        found = _blocks(nodes).cogroup(found).applyInArrow(hand_down, schema)
    return found


def merkle_manifest(docs: DataFrame, values: tuple[str, ...], source: str = "source", doc_id: str = "doc_id",
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """Per document: ``doc_id``, the ``carried`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the ``record_digest`` of ``values``. In a source, leaves ascend by
    doc_id (NULL first), then by digest. While more than one node remains,
    every 16 neighbours become their digest; the last may have fewer, even
    one. The sources' roots, in the order of the sources' bytes (NULL first),
    are joined likewise. ``proof`` lists, from the leaf's run up to the root,
    the digests before and after the node on the way. An empty table has no
    root and gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), record_digest(*values).alias("digest"),
                         F.struct(F.col(doc_id).alias("doc_id"), *carried).alias("row"))
    leaves = written(leaves, "merkle-leaves").withColumn("id", F.col("row.doc_id"))
    layers = climb(written(numbered(leaves, "tree", "id", "digest").drop("id"), "merkle-places"))
    sources = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = climb(written(numbered(sources, "tree", "source"), "merkle-sources"))
    root = sources[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    subroots = descend(sources, root).select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                                             F.col("digest").alias("subroot"), "root")
    return descend(layers, subroots).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
