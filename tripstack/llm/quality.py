"""Quality rules: repetition counts, and divergence from what a language normally looks like.

Each text is described by two histograms: its characters by class, and its
words by common word (function words of several languages, and all others).
All texts of a language together give that language's reference. A text
whose histogram is far from the reference, by Jensen-Shannon distance, isn't
normal prose: tables, code, boilerplate, word lists. Short texts vary by
chance, so the comparison needs a minimum length. How far words may differ
depends on the language's own texts: one with few common words fails if its
distance is an outlier among them.

Everything is a Spark expression over one row's text; only the references
are aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.tables import written
from tripstack.session import checkpointed

SPACES = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it",
                "der", "die", "und", "den", "von", "das", "mit", "zu",
                "de", "la", "le", "et", "les", "des", "que", "en", "un", "pour",
                "el", "y", "los", "las", "se", "del", "por", "con")


@dataclass(frozen=True)
class QualityLimits:
    """A text fails with fewer words, a larger share of repeated words, or a larger distance (0 to 1) from its language.

    Distances count only from ``compared_words`` words on. A text with less than
    ``least_common`` of its language's usual share of common words also fails
    if its word distance lies more than ``word_spread`` interquartile ranges
    above the upper quartile of its language.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    compared_words: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.45
    least_common: float = 0.5
    word_spread: float = 1.5


def _repeated_words(order: str) -> Column:
    """Words covered by the windows at the given positions (sorted array)."""
    size = F.lit(WINDOW_WORDS)
    step = lambda at, i: F.least(size, F.coalesce(F.get(F.col(order), i + 1) - at, size))
    return F.aggregate(F.transform(order, step), F.lit(0), lambda total, n: total + n)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with word and character counts and the two histograms.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    ``characters`` (small letters and others, capitals, digits, marks,
    symbols, spaces) and ``common`` (one count per common word, then all
    other words). NULL texts count as empty.
    """
    others = [c for c in docs.columns if c != text]
    whole = F.coalesce(F.col(text), F.lit(""))
    without = lambda pattern: F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))
    words = docs.select(*others, whole.alias("_text")).withColumn("_words", F.array_remove(F.split("_text", SPACES), ""))
    lines = words.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    windows = F.transform(F.sequence(F.lit(1), F.size("_words") - (WINDOW_WORDS - 1)),
                          lambda i: F.xxhash64(F.slice("_words", i, F.lit(WINDOW_WORDS))))
    counted = lines.select(
        *others, F.size("_words").alias("n_words"), F.length(F.array_join("_words", "")).alias("word_chars"),
        F.length("_text").alias("_chars"), without(r"[#*$%&|<>]+").alias("n_symbols"),
        without(r"\p{Lu}+").alias("_capitals"), without(r"[0-9]+").alias("_digits"),
        without(r"[.,;:!?()'\"-]+").alias("_marks"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.filter(F.transform("_words", F.lower), lambda w: w.isin(*COMMON_WORDS)).alias("_common"),
        F.when(F.size("_words") >= WINDOW_WORDS, windows).otherwise(F.array().cast("array<long>")).alias("_windows"))
    located = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    ordered = counted.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(located)).otherwise(
        F.array().cast("array<struct<hash:long,at:int>>")))
    same = lambda x, i: F.coalesce(F.get(F.col("_ordered"), i)["hash"] == x["hash"], F.lit(False))
    repeated = F.filter("_ordered", lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
    placed = ordered.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    spaces = F.col("_chars") - F.col("word_chars")
    rest = F.col("word_chars") - F.col("_capitals") - F.col("_digits") - F.col("_marks") - F.col("n_symbols")
    count = lambda word: F.size("_common") - F.size(F.array_remove("_common", word))
    long = lambda name: F.col(name).cast("long").alias(name)
    return placed.select(
        *others, long("n_words"), long("word_chars"), long("n_symbols"), long("n_dup_lines"),
        _repeated_words("_repeated").cast("long").alias("n_repeat_words"),
        F.array(rest, "_capitals", "_digits", "_marks", "n_symbols", spaces).alias("characters"),
        F.array(*[count(w) for w in COMMON_WORDS], F.col("n_words") - F.size("_common")).alias("common"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda t, n: t + n)
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1.0)))


def jensen_shannon(left: str, right: str) -> Column:
    """Distance of two share arrays, from 0 (equal) to 1 (nothing in common)."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda t, x: t + x) / 2, F.lit(0.0)))


def language_references(measures: DataFrame, lang: str) -> DataFrame:
    """Per language, the shares of all its texts' characters and words by class."""
    def summed(name: str, bins: int) -> Column:
        return F.array(*[F.sum(F.col(name)[i].cast("double")) for i in range(bins)])

    return (measures.groupBy(lang).agg(summed("characters", 6).alias("characters"),
                                       summed("common", len(COMMON_WORDS) + 1).alias("common"))
            .select(lang, _shares(F.col("characters")).alias("usual_characters"),
                    _shares(F.col("common")).alias("usual_common")))


def judge_quality(docs: DataFrame, limits: QualityLimits = QualityLimits(), doc_id: str = "doc_id",
                  text: str = "text", lang: str = "lang") -> DataFrame:
    """Measures, distances and the verdict of every document.

    ``base_failed`` is set by length and repetition alone; ``kept`` is false
    for these and for texts too far from their language's reference. Texts
    without a language have a reference of their own. Rows with the same
    doc_id are judged one by one; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(lang), F.lit("")).alias("lang"),
                       F.col(text).alias("text"))
    measures = text_measures(rows).transform(checkpointed)
    usual = written(language_references(measures, "lang"), "language-references")
    compared = (measures.join(usual, "lang")
                .withColumns({"characters": _shares(F.col("characters")), "common": _shares(F.col("common"))})
                .withColumns({"character_distance": jensen_shannon("characters", "usual_characters"),
                              "word_distance": jensen_shannon("common", "usual_common")}))
    failed = ((F.col("n_words") < limits.min_words)
              | (100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")))
    long_enough = F.col("n_words") >= limits.compared_words
    quartile = F.percentile_approx("word_distance", [0.25, 0.75], 1000)
    outliers = written(compared.where(long_enough & ~failed).groupBy("lang").agg(quartile.alias("q")).select(
        "lang", (F.col("q")[1] + limits.word_spread * (F.col("q")[1] - F.col("q")[0])).alias("word_limit")), "word-limits")
    common_share = lambda name: 1 - F.element_at(name, -1)
    few_common = common_share("common") < limits.least_common * common_share("usual_common")
    unusual = long_enough & (
        (F.col("character_distance") > limits.max_character_distance) | (F.col("word_distance") > limits.max_word_distance)
        | (few_common & F.coalesce(F.col("word_distance") > F.col("word_limit"), F.lit(False))))
    return compared.join(outliers, "lang", "left").select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & ~unusual).alias("kept"),
                           "character_distance", "word_distance")
