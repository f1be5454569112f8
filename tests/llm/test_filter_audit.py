"""Filters applied one after the other in every order, against a plain loop over documents."""

import random
import re
from itertools import permutations

from tests.llm.rows import PROSE
from tripstack.llm.filter_audit import audit_filters, potentials

DOCS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"


def step_by_step(docs, labels):
    """Every order applied to every document."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    rows = {}
    for at, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((other or "") == text and i is not None and (at is None or i < at) for i, other, _, _ in docs)}
        rows.setdefault(lang or "", []).append((at, fails))
    found, total = {}, {}
    for part, members in rows.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if fails[name]]
                failing = [fails for _, fails in members if fails[name]]
                left = [row for row in left if not row[1][name]]
                total[part, name] = total.get((part, name), 0) + len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                    sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {key: (*values, total[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def audited(spark, docs, labels):
    found = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len({r[:3] for r in found}) == len(found)
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


def test_every_order_and_step(spark):
    chooser = random.Random(5)
    fresh = lambda n: " ".join(f"{w}{chooser.randint(0, 99)}" for w in chooser.choices(PROSE, k=n))
    texts = [fresh(chooser.choice([20, 99, 100, 140])) for _ in range(30)]
    texts += [texts[3].upper(), texts[4] + " 50 %", " ".join(PROSE * 4), "Öl   Ä" * 40, "", None, " \x0b\t", *texts[:9]]
    docs = [(i, t, chooser.choice(["en", "de", None, ""]), "a") for i, t in enumerate(texts)]
    docs += [docs[0], docs[5], (None, texts[0], "en", "a"), (None, "alone", "en", "a"), (7, "another text", "de", "a")]
    chooser.shuffle(docs)
    labels = [(i, chooser.choice([0, 1, None]), chooser.choice([0, 1])) for i in range(0, 40, 2)]
    want = step_by_step(docs, labels)
    assert audited(spark, docs, labels) == want and len(want) == 3 * 600


def test_no_documents_and_no_labels(spark):
    assert audited(spark, [], []) == {}
    assert audited(spark, [(1, "one", "en", "a")], [])["en", "ABCDE", 1] == (0, 1, 0, 1, 0, 0, 120)


def test_potential_of_a_game_with_three_players():
    """Worths 0 0 0 6 0 6 0 6: the first player has a veto and needs any other."""
    found = potentials([0, 0, 0, 6, 0, 6, 0, 6])
    assert [found[7] - found[7 ^ 1 << i] for i in range(3)] == [6 * 4, 6 * 1, 6 * 1]
