import re

import pytest

from tests.llm.rows import PROSE, documents
from tripstack.llm.quality import judge_quality, text_measures


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {p + k for ps in places.values() if len(ps) > 1 for p in ps for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures(spark):
    line = " ".join(PROSE[:9])
    texts = [None, "", " \n\t ", "one", f"{line}\n{line}\n \n{line} end", " ".join(PROSE + PROSE[3:20] + PROSE[5:14]),
             "é 東京 #1 | <b>\x0bx\x0cy\r\n", "same " * 30, " lead " + line + " \n\n", "\u00a0 \u2003 not ascii space"]
    rows = text_measures(documents(spark, texts).select("doc_id", "text")).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}
    assert all(sum(r.characters) == len(texts[r.doc_id] or "") and sum(r.common) == r.n_words for r in rows)


def test_verdicts(spark):
    prose = [" ".join(PROSE[i:] + PROSE[:i] + [f"and the {i}th of it was in a boat"] + PROSE[i::2]) for i in range(20)]
    symbols = " ".join(f"{w}$$$###" for w in PROSE + PROSE[::-1])
    docs = documents(spark, [*prose, symbols, "too short", " ".join(PROSE[:10] * 6), None])
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert all(rows[i].kept for i in range(20))
    assert [(rows[i].base_failed, rows[i].kept) for i in range(20, 24)] == [(False, False), (True, False), (True, False), (True, False)]


def test_word_lists_fail_beside_prose(spark):
    prose = [" ".join(PROSE[i:] + PROSE[:i] + PROSE[i::2] + ["the", "end", "of", "it"]) for i in range(20)]
    words = [a + b for a in ("harbour", "quiet", "pale", "boats", "slowly", "pier", "tide", "hour") for b in PROSE[1:9]]
    rows = {r.doc_id: r for r in judge_quality(documents(spark, [*prose, " ".join(words)])).collect()}
    assert all(rows[i].kept for i in range(20))
    assert not rows[20].base_failed and rows[20].word_distance < 0.45 and not rows[20].kept


@pytest.mark.parametrize("lang", [None, "en"])
def test_short_texts_are_not_compared(spark, lang):
    docs = documents(spark, ["$$$ " * 3 + " ".join(PROSE[:20])] + [" ".join(PROSE)] * 5, lang=lang)
    assert judge_quality(docs).where("kept").count() == 6
    assert judge_quality(docs.limit(0)).count() == 0
