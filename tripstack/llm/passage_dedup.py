"""Removing repeated passages, found through difference-cover anchors.

A difference cover D of period v is a set of remainders such that every
remainder is a difference of two of its members. Hash short windows only at
word positions whose remainder is in D. For any two places i and j there is
a shift below v that brings both into D, so two equal passages of at least
v - 1 plus a short window's words share an anchor at the same distance from
their starts. With v = 13 four positions in thirteen suffice.

Chunks exchange anchors first. Matches are then extended: only passages that
hold an anchor known elsewhere are hashed in full and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tripstack.llm.chunks import (KEYS, binaries, by_bucket, chunk_count, covered, in_chunks, in_order, is_in, sent_keys,
                                  shared_keys)
from tripstack.llm.rolling_hash import BYTE_VALUES, Stretches
from tripstack.llm.text_arrays import text_slices, utf8_bytes

PERIOD, COVER = 13, (0, 1, 3, 9)
#: Longer words get a stronger hash: sums modulo 2^64 can agree for long words with a pattern.
PLAIN_WORD_BYTES = 64
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class ChunkWords:
    """Word hashes of a chunk's documents in order, with each document's first word."""

    def __init__(self, docs: pa.Table):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for column in docs.column("text").chunks:
            for piece in text_slices(column, 1_000_000):
                data, begins = utf8_bytes(piece)
                solid = np.concatenate([[False], ~IS_SPACE[data], [False]])
                edge = np.zeros(len(data) + 1, bool)
                edge[begins] = True
                starts = np.flatnonzero(solid[1:-1] & (edge[:-1] | ~solid[:-2]))
                ends = np.flatnonzero(solid[1:-1] & (edge[1:] | ~solid[2:])) + 1
                own = Stretches(BYTE_VALUES[data]).hashes(starts, ends)
                for at in np.flatnonzero(ends - starts > PLAIN_WORD_BYTES):
                    own[at] = xxhash.xxh64_intdigest(data[starts[at]:ends[at]])
                hashes.append(own)
                counts.append(np.diff(np.searchsorted(starts, begins)))
        self.first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        self.stretches = Stretches(np.concatenate(hashes))
        self.document = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        self.position = np.arange(self.first[-1]) - self.first[self.document]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of ``size`` words within one document."""
        hashes = self.stretches.windows(size)
        inside = np.arange(len(hashes)) + size <= self.first[self.document[:len(hashes)] + 1]
        return np.flatnonzero(inside), hashes[inside]

    def anchors(self, passage: int) -> tuple[np.ndarray, np.ndarray]:
        start, hashes = self.windows(passage - PERIOD + 1)
        covered = np.isin(self.position[start] % PERIOD, COVER)
        return start[covered], hashes[covered]


def remove_repeated_passages(docs: DataFrame, passage_words: int = 20, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Every document without the passages that an earlier one holds, or it holds itself further up.

    A word goes if it lies in any run of ``passage_words`` words that also
    starts earlier: in a document with a smaller doc_id, or before it in the
    same document. Runs are judged on the input. Words are what stands between
    ASCII white space. Columns: doc_id, n_words, n_removed (long), kept_text
    (the kept words joined by a space).

    NULL texts have no words. Rows with the same doc_id count as one document
    after the other, in the order of their texts.
    """
    if passage_words < PERIOD:
        raise ValueError(f"passages need at least {PERIOD} words")
    chunks = chunk_count(docs, text)
    dealt = in_chunks(docs, doc_id, text, chunks)

    def send_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        return sent_keys(key[0].as_py(), ChunkWords(in_order(rows)).anchors(passage_words)[1], chunks)

    def send_passages(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Passages around anchors that other chunks hold too, each with its first document."""
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *binaries(answers, "keys")]))
        rows = in_order(rows)
        words = ChunkWords(rows)
        at, anchors = words.anchors(passage_words)
        at = at[is_in(anchors, known)]
        start, hashes = words.windows(passage_words)
        near = covered(np.maximum(at - PERIOD + 1, 0), at + 1, words.first[-1])[start]
        hashes, first = np.unique(hashes[near], return_index=True)
        ids = rows.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()[words.document[start[near][first]]]
        sent = [(bucket, hashes[x].tobytes(), ids[x].tobytes()) for bucket, x in by_bucket(hashes, chunks)]
        return pa.table({"bucket": pa.array([s[0] for s in sent], pa.int32()),
                         "chunk": pa.array([key[0].as_py()] * len(sent), pa.int32()),
                         "keys": pa.array([s[1] for s in sent], pa.binary()),
                         "ids": pa.array([s[2] for s in sent], pa.binary())})

    def answer_later(rows: pa.Table) -> pa.Table:
        """For every chunk, the passages that another chunk has in an earlier document."""
        keys, ids = binaries(rows, "keys"), binaries(rows, "ids", np.int64)
        every, every_id = np.concatenate(keys), np.concatenate(ids)
        order = np.lexsort((every_id, every))
        every, every_id = every[order], every_id[order]
        later = [own[every_id[np.searchsorted(every, own)] < own_id].tobytes() for own, own_id in zip(keys, ids)]
        return pa.table({"chunk": rows.column("chunk"), "keys": pa.array(later, pa.binary())})

    def keep_words(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = in_order(rows)
        words = ChunkWords(rows)
        start, hashes = words.windows(passage_words)
        repeated = is_in(hashes, np.sort(np.concatenate([np.zeros(0, np.uint64), *binaries(answers, "keys")])))
        again = np.ones(len(hashes), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        start = start[repeated | again]
        keep = ~covered(start, start + passage_words, words.first[-1])
        kept = []
        for number, value in enumerate(rows.column("text")):
            own = keep[words.first[number]:words.first[number + 1]]
            found = (value.as_py() or "").encode().split()
            kept.append(b" ".join(found if own.all() else [w for w, k in zip(found, own.tolist()) if k]).decode())
        total = np.diff(words.first)
        removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first])
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": total, "n_removed": removed,
                         "kept_text": pa.array(kept, pa.string())})

    by_chunk = dealt.groupBy("chunk")
    shared = shared_keys(by_chunk.applyInArrow(send_anchors, KEYS))
    passages = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(send_passages, f"{KEYS}, ids binary")
    later = passages.groupBy("bucket").applyInArrow(answer_later, "chunk int, keys binary")
    id_type = dealt.schema["doc_id"].dataType.simpleString()
    return by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(
        keep_words, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
