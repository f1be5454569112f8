"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds its
letters: each vector is rotated by the letter's place and the three are
multiplied element by element, so the order of letters matters. A text's
vector bundles (adds up) the vectors of its trigrams, a language's prototype
bundles its texts, and a text goes to the language whose prototype has the
largest cosine with it.

Vectors are derived from a fixed seed, so every task builds the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.text_arrays import text_slices

UNDETERMINED = "und"
DIMENSIONS = 512
SYMBOLS = 64  # 0 stands for everything between words, 1-26 for a-z, the rest are shared by all other letters
TEXTS_AT_ONCE = 256


@lru_cache(maxsize=1)
def _symbol_of_code_point() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(20240229).integers(0, 2, (SYMBOLS, DIMENSIONS))
    return (2 * signs - 1).astype(np.int8)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One bundled trigram vector per text; all zeros for a text without letters."""
    points = np.frombuffer(("\n" + "".join(f"{t or ''}\n" for t in texts)).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t or "") + 1 for t in texts])
    symbols = _symbol_of_code_point()[points]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    owner, symbols = owner[keep[1:]], symbols[keep].astype(np.int32)
    middle = symbols[1:-1] != 0
    grams = ((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:])[middle]
    owner = owner[:-1][middle]
    present = np.flatnonzero(np.bincount(grams, minlength=SYMBOLS ** 3))
    column = np.zeros(SYMBOLS ** 3, np.int32)
    column[present] = np.arange(len(present))
    counts = np.bincount(owner * len(present) + column[grams], minlength=len(texts) * len(present))
    letters = _letter_vectors()
    first, second, third = present // SYMBOLS ** 2, present // SYMBOLS % SYMBOLS, present % SYMBOLS
    bound = np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]
    return counts.reshape(len(texts), len(present)).astype(np.float32) @ bound.astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _vector_blocks(column: pa.Array) -> Iterator[np.ndarray]:
    for piece in text_slices(column):
        texts = piece.to_pylist()
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            yield text_vectors(texts[start:start + TEXTS_AT_ONCE])


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and one unit-length prototype for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn one prototype per language from every labelled row.

    Rows whose text or language is NULL teach nothing; repeated rows count
    each time. Tasks return one sum per language they meet, and Spark adds
    these sums; the driver receives one vector per language. Without labelled
    rows the model is empty and every text stays undetermined.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names, row = np.array(batch.column(1).to_pylist(), object), 0
            for block in _vector_blocks(batch.column(0)):
                own = names[row:row + len(block)]
                row += len(block)
                for name in set(own):
                    total[name] = total.get(name, 0) + _unit(block[own == name]).sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(total), pa.string()),
                                          "total": pa.array(list(total.values()), pa.list_(pa.float64()))})

    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    rows = (known.mapInArrow(sums, "lang string, total array<double>")
            .select("lang", F.posexplode("total").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
            .orderBy("lang").collect())
    vectors = np.array([[x.value for x in r.vector] for r in rows]).reshape(len(rows), DIMENSIONS)
    return LanguageModel(tuple(r.lang for r in rows), _unit(vectors).astype(np.float32))


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (the cosine, 0 to 1) for each whole text.

    NULL texts and texts without a letter get ``und`` and 0. Of equal
    cosines the language first in the alphabet wins.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        langs, scores = [np.zeros(0, object)], [np.zeros(0)]
        names = np.array([*model.languages, UNDETERMINED], object)
        for block in _vector_blocks(column):
            cosine = np.zeros((len(block), len(names)))
            cosine[:, :-1] = _unit(block) @ model.prototypes.T
            best = cosine[:, :-1].argmax(axis=1) if model.languages else np.full(len(block), -1)
            best = np.where(block.any(axis=1), best, len(names) - 1)
            langs.append(names[best])
            scores.append(np.clip(cosine[np.arange(len(block)), best], 0, 1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(langs), pa.string()),
                                           pa.array(np.concatenate(scores), pa.float64())], fields=list(kind))

    return predict(F.col(text) if isinstance(text, str) else text)
