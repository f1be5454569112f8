"""Batches added one after the other lose the same bytes as all documents at once."""

import pytest

from tests.llm.rows import PROSE, documents
from tests.llm.test_repeats import odd_texts
from tripstack.llm.string_index import StringIndex
from tripstack.llm.suffix_dedup import remove_repeated_strings


def result(kept):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in kept.collect()}


def test_batches_equal_all_at_once(spark, tmp_path):
    texts = odd_texts()
    want = result(remove_repeated_strings(documents(spark, texts), 100))
    index, found = StringIndex(spark, str(tmp_path)), {}
    for first, last in ((0, 14), (14, 20), (20, len(texts))):
        found |= result(index.add(documents(spark, texts[first:last], first_id=first), f"from {first}"))
    assert found == want and any(removed for _, removed, *_ in want.values())
    sizes = index.levels()
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
    again = result(index.add(documents(spark, texts[14:20], first_id=14), "from 14"))
    assert again == {i: want[i] for i in range(14, 20)} and index.levels() == sizes


def test_empty_batches_and_negative_ids(spark, tmp_path):
    index = StringIndex(spark, str(tmp_path))
    text = " ".join(PROSE)
    assert index.add(documents(spark, [text]).limit(0), "none").count() == 0
    (tmp_path / "versions" / "version=1" / "_temporary").mkdir(parents=True)  # left by a batch that was stopped
    assert result(index.add(documents(spark, [text]), "one"))[0][1] == 0
    assert result(index.add(documents(spark, [text], first_id=1), "two"))[1][1] == len(text)
    with pytest.raises(Exception, match="negative document id"):
        index.add(documents(spark, [text], first_id=-1), "three").count()
