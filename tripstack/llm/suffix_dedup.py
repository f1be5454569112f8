"""Removing repeated strings with a family of suffix arrays that grows logarithmically.

Only places that can hold a repeat are indexed. Every string of ``span``
bytes has a signature: the smallest hash among its short substrings. Equal
strings have equal signatures, and neighbouring strings mostly share one, so
a text falls into segments of strings with one signature. Chunks of
documents first exchange signatures, then send the segments whose signature
occurs elsewhere to the task that owns it.

That task takes the segments in the order of the corpus, in batches. Each
batch gets a suffix array: the starts of all its strings in the order of the
text that follows. It is scanned against the arrays of earlier batches; what
is found there, or earlier in the batch, is a repeat. Arrays of equal size
are merged, so a string is merged a logarithmic number of times.

A line that many documents share in different surroundings gives a different
segment in each, all with one signature. Such common signatures are split
up: each of their strings is a segment of its own, with its hash as
signature. Equal strings still meet, but the others spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstack.llm.chunks import (KEYS, binaries, by_bucket, chunk_count, covered, in_chunks, in_order, is_in,
                                  sent_keys, shared_keys)
from tripstack.llm.rolling_hash import BYTE_VALUES, Stretches
from tripstack.llm.text_arrays import text_slices, utf8_bytes

GRAM_BYTES = 24
LONGEST_SEGMENT = 256
BATCH_STRINGS = 65536
#: Signatures with more different segments than this are split up.
COMMON_SEGMENTS = 2000


class SuffixArrays:
    """Sorted suffixes of everything added so far, in arrays whose sizes at least double.

    A suffix is held as its first ``span`` bytes, all that comparisons need.
    """

    def __init__(self, span: int):
        self.span = span
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Add a batch in corpus order; returns which of its suffixes occurred before."""
        ordered, first = np.unique(suffixes, return_index=True)
        before = np.ones(len(suffixes), bool)
        before[first] = False
        for level in self.levels:
            found = is_in(ordered, level)
            before[first[found]] = True
            ordered, first = ordered[~found], first[~found]
        if len(ordered):
            self.levels.append(ordered)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = np.sort(np.concatenate([self.levels[-1], last]), kind="stable")
        return before


class Segments:
    """Runs of strings with one signature in a chunk's documents, in order.

    ``start`` (in the chunk's bytes) and ``count`` of each run's strings, its
    ``signature``, a hash of its ``content``, whether its text ``loops`` (only
    then can one of its strings repeat inside it), and its ``document``. Runs
    with one of the ``common`` signatures (sorted) are split into their strings.
    """

    def __init__(self, docs: pa.Table, span: int, common: np.ndarray = np.zeros(0, np.uint64)):
        found = [self._runs(np.zeros(0, np.uint8), np.zeros(1, np.int64), span, common)]
        begins, texts = [np.zeros(1, np.int64)], [np.zeros(0, np.uint8)]
        done = 0
        for column in docs.column("text").chunks:
            for piece in text_slices(column):
                data, begin = utf8_bytes(piece)
                start, *others = self._runs(data, begin, span, common)
                found.append((start + done, *others))
                texts.append(data)
                begins.append(begin[1:] + done)
                done += len(data)
        self.text, self.begins = np.concatenate(texts), np.concatenate(begins)
        self.start, self.count, self.signature, self.content, self.loops = map(np.concatenate, zip(*found))
        self.document = np.searchsorted(self.begins, self.start, side="right") - 1

    @staticmethod
    def _runs(data: np.ndarray, begins: np.ndarray, span: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
        if len(data) < span:
            return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, bool))
        stretches = Stretches(BYTE_VALUES[data])
        grams, width, needed = stretches.windows(GRAM_BYTES), 1, span - GRAM_BYTES + 1
        least = grams
        while 2 * width <= needed:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < needed:
            least = np.minimum(least[:width - needed], least[needed - width:])
        inside = covered(begins[:-1], np.maximum(begins[1:] - span + 1, begins[:-1]), len(least))
        change = np.flatnonzero((least[1:] != least[:-1]) | (inside[1:] != inside[:-1])) + 1
        edges = np.unique(np.concatenate([[0, len(least)], change, begins[begins < len(least)]]))
        longest = np.diff(edges)
        if longest.max() > LONGEST_SEGMENT:
            parts = -(-longest // LONGEST_SEGMENT)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            edges = np.append(np.repeat(edges[:-1], parts) + nth * LONGEST_SEGMENT, len(least))
        start, count = edges[:-1], np.diff(edges)
        start, count = start[inside[start]], count[inside[start]]
        # A run goes on after its smallest gram has left only if that gram occurs again.
        leaving = np.concatenate([[0], np.cumsum(grams[:len(least)] == least)])
        loops = leaving[start + count - 1] > leaving[start]
        signature, split = least[start], is_in(least[start], common)
        if split.any():
            parts = np.where(split, count, 1)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start, count = np.repeat(start, parts) + nth, np.repeat(np.where(split, 1, count), parts)
            signature, loops, split = (np.repeat(x, parts) for x in (signature, loops & ~split, split))
        content = stretches.hashes(start, start + count + span - 1)
        return start, count, np.where(split, content, signature), content, loops


def _common(answers: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *binaries(answers, "common")]))


def _answer_signatures(rows: pa.Table) -> pa.Table:
    """For every chunk, which of its signatures other chunks have too, and which are common."""
    keys = binaries(rows, "keys")
    names, at, chunks = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    segments = np.bincount(at, np.concatenate(binaries(rows, "counts", np.uint32)))
    chosen = lambda known: pa.array([own[is_in(own, known)].tobytes() for own in keys], pa.binary())
    return pa.table({"chunk": rows.column("chunk"), "keys": chosen(names[chunks > 1]),
                     "common": chosen(names[segments > COMMON_SEGMENTS])})


def candidate_segments(dealt: DataFrame, span: int, chunks: int) -> tuple[DataFrame, DataFrame]:
    """The segments that can hold a repeat, by the bucket that compares them, and each chunk's common signatures."""
    def send_signatures(key: tuple, rows: pa.Table) -> pa.Table:
        segments = Segments(in_order(rows), span)
        _, first = np.unique(segments.content, return_index=True)
        names, counts = np.unique(segments.signature[first], return_counts=True)
        sent = [(bucket, names[at].tobytes(), counts[at].astype(np.uint32).tobytes()) for bucket, at in by_bucket(names, chunks)]
        return pa.table({"bucket": pa.array([s[0] for s in sent], pa.int32()),
                         "chunk": pa.array([key[0].as_py()] * len(sent), pa.int32()),
                         "keys": pa.array([s[1] for s in sent], pa.binary()),
                         "counts": pa.array([s[2] for s in sent], pa.binary())})

    def send_common_strings(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers):
            return sent_keys(0, np.zeros(0, np.uint64), chunks)
        split = Segments(in_order(rows), span, _common(answers))
        return sent_keys(key[0].as_py(), split.signature[split.signature == split.content], chunks)

    def send_segments(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        """The first of equal segments, if it loops or its signature occurs in another chunk or a different segment."""
        rows = in_order(rows)
        segments = Segments(rows, span, _common(answers))
        _, first = np.unique(segments.content, return_index=True)
        first.sort()
        signature = segments.signature[first]
        ordered = np.sort(signature)
        known = [ordered[1:][ordered[1:] == ordered[:-1]], *binaries(answers, "keys")]
        first = first[segments.loops[first] | is_in(signature, np.sort(np.concatenate(known)))]
        ids = rows.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()[segments.document[first]]
        size = segments.count[first] + span - 1
        sent = []
        for bucket, at in by_bucket(segments.signature[first], chunks):
            own, length = first[at], size[at]
            place = np.repeat(segments.start[own] - (np.cumsum(length) - length), length) + np.arange(length.sum())
            sent.append((bucket, *(x.tobytes() for x in (
                segments.signature[own], ids[at], length, segments.loops[own], segments.content[own], segments.text[place]))))
        names = ("keys", "ids", "sizes", "loops", "contents", "texts")
        buckets, *columns = list(zip(*sent)) or [()] * 7
        return pa.table({"bucket": pa.array(buckets, pa.int32()),
                         "chunk": pa.array([key[0].as_py()] * len(sent), pa.int32()),
                         **{name: pa.array(x, pa.binary()) for name, x in zip(names, columns)}})

    by_chunk = dealt.groupBy("chunk")
    answers = (by_chunk.applyInArrow(send_signatures, f"{KEYS}, counts binary").groupBy("bucket")
               .applyInArrow(_answer_signatures, "chunk int, keys binary, common binary"))
    common = answers.where("octet_length(common) > 0").select("chunk", "common")
    strings = shared_keys(by_chunk.cogroup(common.groupBy("chunk")).applyInArrow(send_common_strings, KEYS))
    known = answers.unionByName(strings, allowMissingColumns=True)
    return by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(
        send_segments, f"{KEYS}, ids binary, sizes binary, loops binary, contents binary, texts binary"), common


def remove_repeated_strings(docs: DataFrame, span: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes of strings that an earlier one holds, or it holds itself further up.

    A byte goes if it lies in any ``span`` bytes of the text's UTF-8 form
    that also start earlier: in a document with a smaller doc_id, or before
    in the same document. Strings are judged on the input. Columns: doc_id,
    n_bytes, n_removed, n_spans (removed stretches; long) and kept (binary:
    removal may cut a character in two).

    NULL texts count as empty. Rows with the same doc_id count as one document
    after the other, in the order of their texts.
    """
    if span < GRAM_BYTES:
        raise ValueError(f"strings need at least {GRAM_BYTES} bytes")
    chunks = chunk_count(docs, text)
    dealt = in_chunks(docs, doc_id, text, chunks)

    def find_repeats(rows: pa.Table) -> pa.Table:
        """For every chunk, which strings of its segments occur earlier: content, first and last string."""
        signature, content = (np.concatenate(binaries(rows, name)) for name in ("keys", "contents"))
        ids, size = (np.concatenate(binaries(rows, name, np.int64)) for name in ("ids", "sizes"))
        text, loops = np.concatenate(binaries(rows, "texts", np.uint8)), np.concatenate(binaries(rows, "loops", bool))
        sender = np.repeat(np.arange(len(rows)), [len(x) // 8 for x in rows.column("keys").to_pylist()])
        start = np.cumsum(size) - size
        order = np.lexsort((np.arange(len(ids)), ids))
        seen: dict[bytes, int] = {}
        copies, originals = [], []
        whole = text.tobytes()
        for at in order.tolist():
            segment = whole[start[at]:start[at] + size[at]]
            (copies if seen.setdefault(segment, at) != at else originals).append(at)
        originals = np.array(originals, np.int64)
        alike = np.sort(signature[originals])
        originals = originals[loops[originals] | is_in(signature[originals], alike[1:][alike[1:] == alike[:-1]])]
        found = [(np.array(copies, np.int64), np.zeros(len(copies), np.int64), size[np.array(copies, np.int64)] - span + 1)]
        index, windows = SuffixArrays(span), np.lib.stride_tricks.sliding_window_view(text, span)
        counts = size[originals] - span + 1
        batch = np.cumsum(counts) // BATCH_STRINGS
        for number in np.unique(batch):
            own, count = originals[batch == number], counts[batch == number]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            suffixes = np.ascontiguousarray(windows[np.repeat(start[own], count) + nth]).view(f"S{span}").ravel()
            before = index.add(suffixes)
            opens = np.flatnonzero(before & ((nth == 0) | ~np.concatenate([[False], before[:-1]])))
            ends = np.concatenate([nth[1:] == 0, [True]])
            closes = np.flatnonzero(before & (ends | ~np.concatenate([before[1:], [False]])))
            found.append((np.repeat(own, count)[opens], nth[opens], nth[closes] + 1))
        segment, begin, end = map(np.concatenate, zip(*found))
        order = np.argsort(sender[segment], kind="stable")
        segment, begin, end = segment[order], begin[order], end[order]
        cuts = np.searchsorted(sender[segment], np.arange(len(rows) + 1))
        parts = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.table({"chunk": rows.column("chunk"), "contents": parts(content[segment]),
                         "begins": parts(begin), "ends": parts(end)})

    def keep_bytes(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = in_order(rows)
        segments = Segments(rows, span, _common(answers))
        names, first, same = np.unique(segments.content, return_index=True, return_inverse=True)
        again = np.ones(len(segments.start), bool)
        again[first] = False
        start, count = segments.start[again], segments.count[again]
        removed = [(start, start + count + span - 1)]
        for content, begin, end in zip(binaries(answers, "contents"), binaries(answers, "begins", np.int64),
                                       binaries(answers, "ends", np.int64)):
            at = segments.start[first[np.searchsorted(names, content)]]
            removed.append((at + begin, at + end + span - 1))
        gone = covered(*map(np.concatenate, zip(*removed)), len(segments.text))
        previous = np.concatenate([[False], gone])[:-1]
        previous[segments.begins[segments.begins < len(gone)]] = False
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[segments.begins])
        kept = [segments.text[a:b][~gone[a:b]].tobytes() for a, b in zip(segments.begins, segments.begins[1:])]
        return pa.table({"doc_id": rows.column("doc_id"), "n_bytes": np.diff(segments.begins), "n_removed": total(gone),
                         "n_spans": total(gone & ~previous), "kept": pa.array(kept, pa.binary())})

    sent, common = candidate_segments(dealt, span, chunks)
    repeats = sent.groupBy("bucket").applyInArrow(
        find_repeats, "chunk int, contents binary, begins binary, ends binary").where("octet_length(contents) > 0")
    id_type = dealt.schema["doc_id"].dataType.simpleString()
    answers = repeats.unionByName(common, allowMissingColumns=True)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        keep_bytes, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
