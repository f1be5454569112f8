"""Misspelled terms, quotation, and accuracy on held-out texts. Terms and texts are made up; "vrolk" and others stand for insults."""

import random

import pytest

from tests.llm.rows import PROSE, documents
from tripstack.llm import toxicity as module
from tripstack.llm.toxicity import Lexicon, fit_toxicity, terms_in, toxicity

INSULTS = ("vrolk", "snarpel", "quibbert", "drozz")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("states", [200_000, 20])
def test_lookup_equals_edit_distances(monkeypatch, states):
    monkeypatch.setattr(module, "MOST_STATES", states)
    chooser = random.Random(6)
    word = lambda low: "".join(chooser.choices("abc", k=chooser.randint(low, 8)))
    terms = {word(2): chooser.random() for _ in range(60)}
    lexicon = Lexicon(terms)
    for _ in range(3000):
        text = word(0)
        near = [(edits(text, t), -w, t) for t, w in terms.items() if edits(text, t) <= (len(t) >= 5)]
        want = (min(near)[2], min(near)[0]) if near else None
        assert lexicon.look_up(text) == want, text


def test_context_tells_quotation_from_abuse():
    lexicon = Lexicon({"vrolk": 1.0})
    use = lambda text: terms_in(text, lexicon)[1].get("vrolk")
    assert use("you vrolk") == (False, 0) and use("go away, VROLKK!") == (False, 1)
    assert use('the paper printed "a vrolk at sea" again') == (True, 0)
    assert use("they said vrolk") == (True, 0)
    assert use('"good morning" and then vrolk') == (False, 0)
    assert use('he said "vrolk". you vrolk!') == (False, 0)
    assert use("a quiet harbour") is None and terms_in(None, lexicon) == (0, {})


def texts(chooser, number):
    """Prose; a third of it abusive."""
    rows = []
    for at in range(number):
        words = chooser.choices(PROSE, k=chooser.randint(8, 60))
        if at % 3 == 0:
            for insult in chooser.sample(INSULTS, 2):
                words.insert(chooser.randint(0, len(words)), insult)
        rows.append((" ".join(words), int(at % 3 == 0)))
    return rows


def test_held_out_texts(spark):
    chooser = random.Random(7)
    rows = texts(chooser, 240)
    docs = documents(spark, [t for t, _ in rows])
    labels = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)] + [(3, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert set(model.weights) == set(INSULTS)
    new = texts(chooser, 90) + [("you snarpell, you quibert", 1), (f'{" ".join(PROSE)} "vrolk" {" ".join(PROSE)}', 0), (None, 0), ("", 0)]
    found = documents(spark, [t for t, _ in new]).select("doc_id", toxicity("text", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert [int(r.score >= 0.7) for r in sorted(found)] == [x for _, x in new]
    few = fit_toxicity(docs, labels, most=60)
    assert set(few.weights) <= set(INSULTS) and few.weights


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["vrolk"])
    model = fit_toxicity(docs, spark.createDataFrame([(0, 1)], "doc_id long, toxic int"))
    assert model.weights == {} and docs.select(toxicity("text", model)).first()[0] < 0.5
    assert docs.limit(0).select(toxicity("text", model)).count() == 0
