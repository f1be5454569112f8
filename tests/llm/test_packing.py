import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents
from tripstack.llm import packing
from tripstack.llm.packing import OpenCapacities, best_fit_decreasing, exact_fits, load_encoder, pack_documents, token_pieces
from tripstack.llm.queries import token_ranks_file

ODD_TEXTS = [None, "", " ", "it's  two\n\nlines \t", "<|endoftext|> naïve 東京 🎉🎉 Ω≈ç \x00 ​", "aaaaaaa" * 99, "1234567 $$$ ...\r\n"]


def one_by_one(lengths, capacity):
    """Best fit decreasing over single pieces: the number of sequences used."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_tree_finds_the_tightest_open_capacity():
    chooser, tree, open_ = random.Random(1), OpenCapacities(100), set()
    for _ in range(2000):
        size = chooser.randint(0, 100)
        (open_.discard if size in open_ else open_.add)(size)
        tree.set(size, size in open_)
        asked = chooser.randint(1, 100)
        assert tree.tightest(asked) == min((c for c in open_ if c >= asked), default=None)


def test_classes_are_packed_like_single_pieces():
    chooser = random.Random(2)
    for _ in range(200):
        capacity = chooser.choice([10, 64, 100])
        lengths = [chooser.randint(1, capacity) for _ in range(chooser.choice([1, 30, 300]))]
        runs = best_fit_decreasing({n: lengths.count(n) for n in set(lengths)}, capacity)
        places = [(r.sequence + s, r.offset + e * r.length, r.length) for r in runs for s in range(r.sequences) for e in range(r.each)]
        assert sorted(p[2] for p in places) == sorted(lengths)
        ends = {}
        for sequence, offset, length in sorted(places):
            assert offset == ends.get(sequence, 0)
            ends[sequence] = offset + length
        assert max(ends.values()) <= capacity and len(ends) == one_by_one(lengths, capacity)


@pytest.mark.parametrize("capacity", [7, 10, 64])
def test_exact_fits_leave_the_number_of_sequences_as_it_is(capacity):
    chooser = random.Random(capacity)
    for _ in range(300):
        lengths = [chooser.randint(1, capacity) for _ in range(chooser.choice([1, 9, 200]))]
        fits, sequence, offset = exact_fits(np.array(lengths), capacity)
        filled = {}
        for length, fit, at, begin in sorted(zip(lengths, fits, sequence, offset), key=lambda x: x[3]):
            if fit:
                assert begin == filled.get(at, 0)
                filled[at] = begin + length
        assert set(filled.values()) <= {capacity}
        rest = [length for length, fit in zip(lengths, fits) if not fit]
        assert len(filled) + one_by_one(rest, capacity) == one_by_one(lengths, capacity)


def test_tokens_equal_the_tokenizer_file():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ODD_TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = token_pieces(text, load_encoder(token_ranks_file()), 16)
        sizes = [len(p) // 4 for p in pieces]
        assert np.frombuffer(b"".join(pieces), "<u4").tolist() == ids
        assert set(sizes[1:]) <= {16} and 0 < sizes[0] <= 16


@pytest.mark.parametrize("block_tokens", [2_000_000, 150])
def test_documents_fill_sequences_without_gaps(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block_tokens)
    chooser = random.Random(4)
    texts = ODD_TEXTS + [" ".join(chooser.choices(["sea", "harbour", "x"], k=chooser.randint(1, 90))) for _ in range(120)]
    docs = documents(spark, texts)
    rows = pack_documents(docs.union(docs.where("doc_id < 9")), token_ranks_file(), capacity=32).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 32 and len(ends) == one_by_one([r.length for r in rows], 32)
    assert {bytes(r.ids) for r in rows if r.doc_id == 0} == {bytes(4)} and all(len(r.ids) == 4 * r.length for r in rows)
    for r in rows:
        assert r.start == (0 if r.piece == 0 else min(x.length for x in rows if x.doc_id == r.doc_id and x.piece == 0) + 32 * (r.piece - 1))
    assert pack_documents(docs.limit(0), token_ranks_file()).count() == 0
