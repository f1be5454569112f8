"""Toxicity of texts from a learned lexicon, misspelled terms included.

The lexicon holds words that are much more common in texts labelled toxic.
A text's words are looked up with Levenshtein automata: a word's automaton
accepts all spellings within one edit of it, and intersected with the
lexicon's trie it yields the terms that the word may stand for. The
intersection is made deterministic as words come by, so most words end after
a few letters, in a state from which no term can be reached.

A misspelling weighs three quarters of its term, unless the labels say more:
where ordinary words lie within an edit of a term, its misspellings mean
nothing. The context of each term found is scored, too: quotation marks around
it and words of reporting nearby speak for quotation, words of address for
abuse. A logistic model turns the weights of both kinds into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.tables import written

WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile("[\"“”„«»]")
#: Words on each side of a term, and characters within which its quotation marks stand.
CONTEXT_WORDS, CONTEXT_CHARACTERS = 5, 120
#: Words that report speech, and words that address somebody, in English, German, French and Spanish.
REPORTING = frozenset("said says called wrote word words term quote sagte nannte schrieb wort dit appelé écrit mot dijo llamó escribió palabra".split())
ADDRESS = frozenset("you your yourself du dich dir ihr euch tu toi vous tes eres usted vosotros".split())
#: Terms with fewer letters are matched exactly.
SHORTEST_MISSPELLED = 5
MOST_STATES = 200_000


class Lexicon:
    """Terms with weights, found in words with at most one letter changed, added or left out."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in sorted(weights):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self._forget()

    def _forget(self) -> None:
        self.number = {frozenset(): 0, frozenset([(0, 0)]): 1}
        self.members = list(self.number)
        self.steps: list[dict[str, int]] = [{}, {}]
        self.ends: dict[int, tuple[str, int] | None] = {0: None}

    def _step(self, state: int, letter: str) -> int:
        """Where a letter leads: sets of (trie node, edits so far)."""
        reached = set()
        for node, edits in self.members[state]:
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if not edits:
                reached.add((node, 1))
                for child in children.values():
                    reached.add((child, 1))
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))
        members = frozenset(x for x in reached if not x[1] or (x[0], 0) not in reached)
        if members not in self.number:
            self.number[members] = len(self.members)
            self.members.append(members)
            self.steps.append({})
        self.steps[state][letter] = self.number[members]
        return self.number[members]

    def _end(self, state: int) -> tuple[str, int] | None:
        """The term that a word ending here stands for, and its edits; of several the nearest, then the heaviest."""
        found = [(self.term[node], edits) for node, edits in self.members[state]]
        found += [(self.term[child], 1) for node, edits in self.members[state] if not edits for child in self.children[node].values()]
        found = [(t, e) for t, e in found if t and (not e or len(t) >= SHORTEST_MISSPELLED)]
        self.ends[state] = min(found, key=lambda x: (x[1], -self.weights[x[0]], x[0]), default=None)
        return self.ends[state]

    def look_up(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` stands for, and the number of edits (0 or 1)."""
        state, steps = 1, self.steps
        for letter in word:
            following = steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not state:
                return None
        found = self.ends[state] if state in self.ends else self._end(state)
        if len(self.members) > MOST_STATES:
            self._forget()
        return found


def is_quotation(text: str, words: list[re.Match], at: int) -> bool:
    """Whether the context of the word ``at`` speaks for quotation rather than abuse."""
    start, end = words[at].span()
    before = text[max(0, start - CONTEXT_CHARACTERS):start].rpartition("\n")[2]
    after = text[end:end + CONTEXT_CHARACTERS].partition("\n")[0]
    near = {w[0] for w in words[max(0, at - CONTEXT_WORDS):at + CONTEXT_WORDS + 1]}
    marked = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None
    return 2 * marked + bool(near & REPORTING) - bool(near & ADDRESS) >= 1


def terms_in(text: str | None, lexicon: Lexicon) -> tuple[int, dict[str, tuple[bool, int]]]:
    """The number of different words, and for each term found whether it is only quoted, and its edits.

    Of several uses of a term the most abusive one counts, then the best spelled.
    """
    text = (text or "").lower()
    words = WORD.findall(text)
    known = {word: found for word in set(words) if (found := lexicon.look_up(word))}
    best: dict[str, tuple[bool, int]] = {}
    if known:
        places = list(WORD.finditer(text))
        for at, word in enumerate(words):
            if word in known:
                term, edits = known[word]
                best[term] = min(best.get(term, (True, 2)), (is_quotation(text, places, at), edits))
    return len(set(words)), best


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of each term as spelled and misspelled, and the logistic model's coefficients.

    These belong to the constant, the weights of terms in abuse and in
    quotation, and the logarithm of the number of different words.
    """

    weights: dict[str, tuple[float, float]]
    coefficients: tuple[float, float, float, float]

    def score(self, words: int, found: dict[str, tuple[bool, int]]) -> float:
        sums = [0.0, 0.0]
        for term in sorted(found):
            quoted, edits = found[term]
            sums[quoted] += self.weights[term][edits]
        total = float(np.dot(self.coefficients, [1.0, *sums, log1p(words)]))
        return 1 / (1 + exp(-max(-500.0, min(500.0, total))))


#: What the coefficients are without any labels, and how firmly that is believed.
USUAL, FIRMNESS = np.array([-3.0, 0.5, 0.05, 0.0]), np.array([0.01, 1.0, 1.0, 1.0])
#: Texts in which a term must occur, standard errors by which its weight must exceed ``LEAST_WEIGHT``, terms kept.
FEWEST_TEXTS, STANDARD_ERRORS, LEAST_WEIGHT, MOST_TERMS = 3, 2.0, 1.0, 5000


def term_weight(toxic: float, clean: float, texts: tuple[int, int]) -> float:
    """Log ratio of the shares of toxic and clean texts with a term; ``texts`` has the number of clean and toxic ones."""
    return log((toxic + 0.5) / (texts[1] + 1)) - log((clean + 0.5) / (texts[0] + 1))


def misspelled_weight(weight: float, toxic: float, clean: float, texts: tuple[int, int]) -> float:
    """Three quarters of the term's weight, corrected by the texts that hold misspellings of it; never below 0."""
    odds = exp(0.75 * weight) * texts[1] / texts[0]
    found = (toxic + 2 * odds / (1 + odds)) / (clean + 2 / (1 + odds))
    return max(0.0, log(found * texts[0] / texts[1]))


def fit_logistic(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Coefficients by Newton's method with shorter steps where the full one leads uphill, drawn towards ``USUAL``."""
    def loss(at: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (rows @ at)).sum() + (FIRMNESS * (at - USUAL) ** 2).sum() / 2

    found = USUAL
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (labels - chance) - FIRMNESS * (found - USUAL)
        step = np.linalg.solve((rows.T * (chance * (1 - chance))) @ rows + np.diag(FIRMNESS), slope)
        while np.abs(step).max() > 1e-6 and loss(found + step) > loss(found):
            step = step / 2
        found = found + step
    return tuple(found.tolist())


def _labelled(docs: DataFrame, labels: DataFrame, most: int, doc_id: str, text: str) -> DataFrame:
    """Texts of about ``most`` labelled documents at most, chosen by a hash of their ids, with their label (0 or 1)."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most / max(most, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    return written(rows.select("text", "toxic"), "toxicity-sample")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn terms and coefficients from ``labels`` (doc_id, toxic) of documents.

    More than ``most`` labelled documents are sampled. Without labels of both
    kinds no terms are known. Of repeated labels the largest counts; other
    labels than 0 and 1 are ignored.
    """
    sample = _labelled(docs, labels, most, doc_id, text)
    found = dict(sample.groupBy("toxic").count().collect())
    texts = found.get(0, 0), found.get(1, 0)
    if not all(texts):
        return ToxicityModel({}, tuple(USUAL.tolist()))

    @F.arrow_udf("array<string>")
    def words(column: pa.Array) -> pa.Array:
        return pa.array([sorted(set(WORD.findall((x.as_py() or "").lower()))) for x in column], pa.list_(pa.string()))

    toxic, clean = F.col("toxic_texts") + 0.5, F.col("clean_texts") + 0.5
    weight = F.log(toxic / (texts[1] + 1)) - F.log(clean / (texts[0] + 1))
    counted = (sample.select("toxic", F.explode(words("text")).alias("term")).groupBy("term")
               .agg(F.sum("toxic").alias("toxic_texts"), F.sum(1 - F.col("toxic")).alias("clean_texts"))
               .where(F.col("toxic_texts") >= FEWEST_TEXTS)
               .where(weight - STANDARD_ERRORS * F.sqrt(1 / toxic + 1 / clean) >= LEAST_WEIGHT))
    counts = {r.term: (r.clean_texts, r.toxic_texts) for r in counted.orderBy(weight.desc(), "term").limit(MOST_TERMS).collect()}
    lexicon = Lexicon({term: term_weight(own[1], own[0], texts) for term, own in counts.items()})

    @F.arrow_udf("struct<words:long,terms:array<string>,quoted:array<boolean>,edits:array<int>>")
    def look(column: pa.Array) -> pa.Array:
        rows = [terms_in(x.as_py(), lexicon) for x in column]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in rows], pa.int64()), pa.array([list(f) for _, f in rows], pa.list_(pa.string())),
             pa.array([[q for q, _ in f.values()] for _, f in rows], pa.list_(pa.bool_())),
             pa.array([[e for _, e in f.values()] for _, f in rows], pa.list_(pa.int32()))], names=["words", "terms", "quoted", "edits"])

    looked = [(r.toxic, r.found.words, dict(zip(r.found.terms, zip(r.found.quoted, r.found.edits))))
              for r in sample.select("toxic", look("text").alias("found")).collect()]
    return _fitted(looked, counts, texts)


def _fitted(looked: list[tuple[int, int, dict[str, tuple[bool, int]]]], counts: dict[str, tuple[int, int]],
            texts: tuple[int, int]) -> ToxicityModel:
    """The model of the terms with these counts. A text's own label takes no part in the weights of its terms."""
    misspelled = {term: [0, 0] for term in counts}
    for label, _, found in looked:
        for term, (_, edits) in found.items():
            misspelled[term][label] += edits

    def weights(term: str, label: int | None = None, edits: int = 0) -> tuple[float, float]:
        own = [n - (label == kind and not edits) for kind, n in enumerate(counts[term])]
        near = [n - (label == kind and edits) for kind, n in enumerate(misspelled[term])]
        weight = term_weight(own[1], own[0], texts) if own[1] >= FEWEST_TEXTS - 1 else 0.0
        return weight, misspelled_weight(weight, near[1], near[0], texts)

    rows = np.zeros((len(looked), 4))
    for row, (label, words, found) in zip(rows, looked):
        row[[0, 3]] = 1, log1p(words)
        for term, (quoted, edits) in found.items():
            row[1 + quoted] += weights(term, label, edits)[edits]
    return ToxicityModel({term: weights(term) for term in counts}, fit_logistic(rows, np.array([x[0] for x in looked])))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of each whole text, from 0 to 1. NULL counts as empty."""
    lexicon = Lexicon({term: weight for term, (weight, _) in model.weights.items()})

    @F.arrow_udf("double")
    def judge(column: pa.Array) -> pa.Array:
        return pa.array([model.score(*terms_in(x.as_py(), lexicon)) for x in column], pa.float64())

    return judge(F.col(text) if isinstance(text, str) else text)
