"""Passages and strings that occur earlier, against plain loops over all windows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import PROSE, documents
from tripstack.llm import chunks, suffix_dedup
from tripstack.llm.passage_dedup import COVER, PERIOD, remove_repeated_passages
from tripstack.llm.suffix_dedup import SuffixArrays, remove_repeated_strings


def without_repeats(items, size):
    """Per sequence (in corpus order), whether each item lies in a window that starts earlier elsewhere."""
    seen, gone = set(), []
    for sequence in items:
        own = [False] * len(sequence)
        for start in range(len(sequence) - size + 1):
            window = tuple(sequence[start:start + size])
            if window in seen:
                own[start:start + size] = [True] * size
            seen.add(window)
        gone.append(own)
    return gone


def odd_texts():
    chooser = random.Random(11)
    words = [f"{a}{b}" for a in ("sea", "öl", "tide", "東") for b in range(60)]
    fresh = lambda n: chooser.choices(words, k=n)
    shared, other = fresh(70), fresh(45)
    texts = [" ".join(fresh(chooser.randint(0, 40)) + shared[chooser.randint(0, 30):chooser.randint(31, 70)] + fresh(9)) for _ in range(25)]
    texts += [" ".join(shared), " ".join(shared), "\n".join(other + other), "ab" * 400, "ab" * 170, "x" * 300, "x" * 300 + "y",
              None, "", "  \t", "one", " ".join(PROSE), "\x0b".join(PROSE), " ".join(["again"] * 50), "a\x00" * 120]
    chooser.shuffle(texts)
    return texts


@pytest.fixture(params=[8_000_000, 2_000])
def chunk_bytes(request, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", request.param)


def test_cover_brings_any_two_places_together():
    for i in range(PERIOD):
        for j in range(PERIOD):
            assert any((i + s) % PERIOD in COVER and (j + s) % PERIOD in COVER for s in range(PERIOD))


def test_passages(spark, chunk_bytes):
    texts = odd_texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    want = {i: (len(w), sum(g), " ".join(x for x, gone in zip(w, g) if not gone))
            for i, (w, g) in enumerate(zip(words, without_repeats(words, 20)))}
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents(spark, texts), 20).collect()}
    assert found == want


def test_long_words_with_a_pattern_are_told_apart(spark):
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [" ".join([*PROSE[:10], word, *PROSE[10:20]]) for word in (pattern, pattern.translate({97: "b", 98: "a"}), pattern)]
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(documents(spark, texts), 20).collect()} == {0: 0, 1: 0, 2: 21}


@pytest.mark.parametrize("common_segments", [2000, 3])
def test_strings(spark, chunk_bytes, monkeypatch, common_segments):
    monkeypatch.setattr(suffix_dedup, "BATCH_STRINGS", 500)
    monkeypatch.setattr(suffix_dedup, "COMMON_SEGMENTS", common_segments)
    texts = odd_texts()
    data = [(t or "").encode() for t in texts]
    want = {}
    for i, (text, gone) in enumerate(zip(data, without_repeats(data, 100))):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(documents(spark, texts), 100).collect()}
    assert found == want


def test_a_line_in_many_surroundings_does_not_fill_one_task(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COMMON_SEGMENTS", 50)
    chooser = random.Random(12)
    fresh = lambda: "".join(chooser.choices("abcdefghijklmnop ", k=150))
    line, passage = " ".join(PROSE)[:53], " ".join(PROSE)[60:180]
    docs = documents(spark, [fresh() + line + fresh() + passage + fresh() for _ in range(400)])
    sent, _ = suffix_dedup.candidate_segments(chunks.in_chunks(docs, "doc_id", "text", 8), 100, 8)
    loads = [r[0] for r in sent.groupBy("bucket").agg(F.sum(F.octet_length("contents") / 8)).collect()]
    assert max(loads) < 400
    removed = {r.doc_id: r.n_removed for r in remove_repeated_strings(docs, 100).collect()}
    assert removed[0] == 0 and all(removed[i] >= 120 for i in range(1, 400))


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_rows_with_one_id_and_empty_tables(spark, remove):
    docs = documents(spark, [" ".join(PROSE)])
    twice = remove(docs.union(docs)).collect()
    assert len(twice) == 2 and sorted(r.n_removed > 0 for r in twice) == [False, True]
    assert remove(docs.limit(0)).count() == 0


def test_arrays_find_earlier_suffixes_and_stay_few():
    chooser = np.random.default_rng(3)
    arrays, seen = SuffixArrays(4), set()
    for _ in range(60):
        batch = chooser.integers(97, 102, (40, 4), np.uint8)
        want = []
        for row in batch.tolist():
            want.append(tuple(row) in seen)
            seen.add(tuple(row))
        assert arrays.add(batch.view("S4").ravel()).tolist() == want
        sizes = [len(level) for level in arrays.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:])) and sum(sizes) == len(seen)
