"""Packing token pieces into fixed-length training sequences, best fit decreasing.

Pieces of equal length are interchangeable, so the packing depends only on
how many pieces there are of each length. The packer places whole classes:
for the longest pieces first, a segment tree over remaining capacities finds
the tightest open sequence in logarithmic time. Its input is one count per
length and its output a short list of runs, whatever the number of pieces.

Most tokens stay where they are made. Best fit decreasing always joins two
pieces that fill a sequence exactly, since the longer one's room can take
nothing before the shorter one comes. So each task closes such pairs, and
pieces of full length, among its own documents; the number of sequences
doesn't change by that. Only the other pieces are dealt out: Spark counts
their lengths, numbers the pieces of each length, and looks up every place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripstack.llm.tables import written

#: Tokens among which a task looks for pairs at a time, and so holds in memory.
BLOCK_TOKENS = 1_000_000

SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


#: A special token: one id, the first after the ranks.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_encoder(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE from a rank file: per line a token in base64 and its id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(text: str | None, encoder: tiktoken.Encoding, capacity: int, end_id: int = 0) -> list[bytes]:
    """Token ids of a whole text plus ``end_id``, cut into pieces of at most ``capacity``.

    Each piece holds little-endian 32-bit ids. Only the first piece of a
    longer text may be shorter. ``<|endoftext|>`` within a text is one token.
    None counts as empty: one piece holding ``end_id``.
    """
    ids = np.array([*encoder.encode(text or "", allowed_special="all"), end_id], "<u4").tobytes()
    first = len(ids) % (4 * capacity) or 4 * capacity
    return [ids[:first], *(ids[at:at + 4 * capacity] for at in range(first, len(ids), 4 * capacity))]


class OpenCapacities:
    """A segment tree over capacities that finds the smallest open one that is large enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = self.leaves + capacity
        self.any[node] = is_open
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        node = self.leaves + length
        if self.any[node]:
            return length
        while node > 1 and (node % 2 or not self.any[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


@dataclass(frozen=True)
class Run:
    """Pieces of one length, from number ``first`` on, ``each`` to a sequence, in ``sequences`` neighbouring ones."""

    length: int
    first: int
    each: int
    sequence: int
    sequences: int
    offset: int


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where best fit decreasing puts ``counts[length]`` pieces of each length."""
    tree, open_ = OpenCapacities(capacity), {}
    runs: list[Run] = []
    used = 0

    def put_back(room: int, first: int, number: int) -> None:
        if room and number:
            open_.setdefault(room, []).append((first, number))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, new = capacity, -(-left // (capacity // length))
                put_back(room, used, new)
                used += new
            first, number = open_[room].pop()
            tree.set(room, bool(open_[room]))
            each = min(room // length, left)
            filled = min(number, left // each)
            runs.append(Run(length, done, each, first, filled, capacity - room))
            put_back(room - each * length, first, filled)
            put_back(room, first + filled, number - filled)
            done, left = done + each * filled, left - each * filled
    return runs


class Places:
    """Looks up where ``best_fit_decreasing`` puts the n-th piece of a length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        ordered = sorted(best_fit_decreasing(counts, capacity), key=lambda r: (r.length, r.first))
        self.length, self.first, self.each, self.sequence, _, self.offset = (
            np.array([getattr(r, name) for r in ordered], np.int64) for name in Run.__annotations__)

    def at(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequences and offsets of pieces, given their lengths and their numbers (from 0) within a length."""
        run = np.zeros(len(length), np.int64)
        for value in np.unique(length):
            own = slice(*np.searchsorted(self.length, [value, value + 1]))
            run[length == value] = own.start + np.searchsorted(self.first[own], number[length == value], side="right") - 1
        step = number - self.first[run]
        return self.sequence[run] + step // self.each[run], self.offset[run] + step % self.each[run] * length


def pack(pieces: DataFrame, capacity: int, length: str = "length", order: tuple[str, ...] = ()) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``: their place in sequences of ``capacity`` tokens.

    ``length`` must lie between 1 and ``capacity``. ``pieces`` is read twice,
    so it should be stored. ``order`` names columns that tell rows apart; they
    spread the pieces of a frequent length over tasks. Equal rows take
    neighbouring places. An empty table gives an empty result.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(*order), F.lit(parts)) if order else F.lit(0)
    within = W.partitionBy("length", "part").orderBy(*([f"piece.{name}" for name in order] or [F.lit(0)]))
    numbered = pieces.select(
        F.struct(*pieces.columns).alias("piece"), F.col(length).alias("length"), part.alias("part"))
    sizes = numbered.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(W.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    places = Places({r[0]: r[1] for r in pieces.groupBy(length).agg(F.count("*")).collect()}, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        found = places.at(*(x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (size, number)))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    return (numbered.withColumn("number", F.row_number().over(within)).join(before, ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("number") - 1))
            .select("piece.*", "place.sequence_id", "place.offset"))


def exact_fits(length: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which pieces fill a sequence alone or in pairs; their sequences (from 0) and offsets."""
    order = np.argsort(length, kind="stable")
    number = np.empty(len(length), np.int64)
    number[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
    count = np.bincount(length, minlength=capacity + 1)
    paired = np.minimum(count, count[::-1])
    paired[capacity] = count[capacity]
    each = np.ones(capacity + 1, np.int64)
    if capacity % 2 == 0:
        paired[capacity // 2] -= count[capacity // 2] % 2
        each[capacity // 2] = 2
    sequences = np.where(2 * np.arange(capacity + 1) >= capacity, paired // each, 0)
    longer = np.where(length == capacity, capacity, np.maximum(length, capacity - length))
    sequence = (np.cumsum(sequences) - sequences)[longer] + number // each[length]
    offset = np.where(2 * length == capacity, number % 2 * length, np.where(length == longer, 0, longer))
    return number < paired[length], sequence, offset


def _cut_and_pair(batches: Iterator[pa.RecordBatch], encoder: tiktoken.Encoding, capacity: int,
                  end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents (doc_id, text), with places for those that fit exactly.

    Sequences are numbered from 2^32 times one more than the task's partition.
    """
    closed = (TaskContext.get().partitionId() + 1) << 32
    for doc_ids, pieces in _blocks(batches, encoder, capacity, end_id):
        count = np.array([len(own) for own in pieces])
        piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        ids = [ids for own in pieces for ids in own]
        length = np.array([len(x) for x in ids]) // 4
        fits, sequence, offset = exact_fits(length, capacity)
        yield pa.RecordBatch.from_pydict({
            "doc_id": doc_ids.take(pa.array(np.repeat(np.arange(len(count)), count))), "piece": piece.astype(np.int32),
            "start": np.where(piece == 0, 0, np.repeat(length[piece == 0], count) + (piece - 1) * capacity), "length": length,
            "ids": pa.array(ids, pa.binary()), "sequence_id": pa.array(sequence + closed, mask=~fits),
            "offset": pa.array(offset, mask=~fits)})
        closed += len(length)
    # The worker lives on for other tasks; without this it would keep the batches' memory.
    pa.default_memory_pool().release_unused()


def _blocks(batches: Iterator[pa.RecordBatch], encoder: tiktoken.Encoding, capacity: int,
            end_id: int) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """Neighbouring documents of about ``BLOCK_TOKENS`` in all: their ids and their pieces."""
    doc_ids, pieces, tokens = [], [], 0
    for batch in batches:
        begin = 0
        for at, text in enumerate(batch.column(1)):
            pieces.append(token_pieces(text.as_py(), encoder, capacity, end_id))
            tokens += sum(map(len, pieces[-1])) // 4
            if tokens >= BLOCK_TOKENS or at == len(batch) - 1:
                doc_ids.append(batch.column(0).slice(begin, at + 1 - begin))
                begin = at + 1
            if tokens >= BLOCK_TOKENS:
                yield pa.concat_arrays(doc_ids), pieces
                doc_ids, pieces, tokens = [], [], 0
    if pieces:
        yield pa.concat_arrays(doc_ids), pieces


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document's token pieces in sequences of ``capacity`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids`` (binary: the piece's tokens as little-endian
    32-bit ids), ``sequence_id`` and ``offset``. Rows with the same doc_id are
    packed one by one; NULL texts count as empty. An empty table gives an
    empty result.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    columns = f"doc_id {named.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    cut = named.mapInArrow(lambda batches: _cut_and_pair(batches, load_encoder(ranks_file), capacity, end_id),
                           f"{columns}, sequence_id long, offset long")
    stored = written(cut, "token-pieces")
    rest = stored.where("sequence_id IS NULL").drop("sequence_id", "offset")
    return stored.where("sequence_id IS NOT NULL").union(pack(rest, capacity, order=("doc_id", "piece", "ids")))
