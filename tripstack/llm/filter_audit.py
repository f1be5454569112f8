"""What each filter of a chain removes, in every order, and its fair share of the removals.

Filters are judged once per document. Documents that fail the same filters
are alike for any order, so all orders follow from counts per set of failed
filters. Every set of filters (a coalition) is a game whose worth is the
number of documents it removes. Hart and Mas-Colell's potential of a
coalition is found from the potentials of the coalitions with one filter
less: with n filters, P(S) = (worth(S) + sum of P(S without i)) / n. A
filter's Shapley value, its removals averaged over all orders, is the
potential of all filters minus the potential without it. What a filter
removes at a step is the difference of two coalitions' worths.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.tables import written

RULES = "ABCDE"
BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))


def failed_rules(text: str | None) -> int:
    """The rules that a text fails on its own, as a number with bit i set for ``RULES[i]``.

    A: under 100 words. B: under 80 % of its words are distinct. C: more than
    10 % of its characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    None counts as empty.
    """
    data = (text or "").encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words)) + 4 * (100 * capitals > 10 * len(text or ""))
            + 8 * (len(data.translate(None, SYMBOLS)) < len(data)))


def potentials(worth: list[int]) -> list[int]:
    """``factorial(n)`` times the potential of every coalition of n players; its bits are its members."""
    players = len(worth).bit_length() - 1
    unit = lcm(*range(1, players + 1))
    found = [0] * len(worth)
    for coalition in range(1, len(worth)):
        members = [i for i in range(players) if coalition >> i & 1]
        found[coalition] = (unit * worth[coalition] + sum(found[coalition ^ 1 << i] for i in members)) // len(members)
    return [p * factorial(players) // unit for p in found]


def orders(rules: str) -> list[tuple[str, int, int, int]]:
    """For every order and step (from 1): the order, the step, the filter's bit and the earlier filters' bits."""
    bit = {name: 1 << i for i, name in enumerate(rules)}
    return [("".join(order), step, bit[name], sum(bit[x] for x in order[:step - 1]))
            for order in permutations(rules) for step, name in enumerate(order, 1)]


def failure_counts(docs: DataFrame, labels: DataFrame, part: str, doc_id: str, text: str) -> DataFrame:
    """Documents by part and set of failed filters (``failed``): ``n``, ``n_good`` and ``n_toxic``.

    Copies are counted before they meet, so a text that a third of all
    documents share costs one row per task and part.
    """
    @F.arrow_udf("int")
    def judge(column: pa.Array) -> pa.Array:
        return pa.array([failed_rules(x.as_py()) for x in column], pa.int32())

    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = docs.select(F.col(doc_id).alias("id"), F.coalesce(part, F.lit("")).alias("part"), judge(text).alias("failed"),
                         F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("content"))
    same = ["content", "part", "failed"]
    rows = (judged.groupBy("id", *same).agg(F.count("*").alias("n")).join(marks, "id", "left")
            .groupBy(*same, F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
            .agg(F.sum("n").alias("n"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "n")).alias("first")))
    rows = written(rows, "failed-filters")
    first = rows.groupBy("content").agg(F.min(F.struct("first.unnamed", "first.id")).alias("original"))
    split = rows.join(first, "content").select("*", F.when(
        F.struct("first.unnamed", "first.id") == F.col("original"), F.col("first.n")).otherwise(0).alias("originals"))
    counts = split.select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))))
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("n_good"), F.sum(F.col("n") * F.col("toxic")).alias("n_toxic"))


def _removed(count: str, coalition: int) -> Column:
    """How many documents fail a filter of the coalition."""
    return F.sum(F.when(F.col("failed").bitwiseAND(F.lit(coalition)) != 0, F.col(count)).otherwise(0))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Counts per ``part``, ``filter_order`` and ``step`` of five filters applied one after the other.

    Filters A to D are those of ``failed_rules``; a text fails E if a document
    with a smaller doc_id has the same text, in whatever part and even if that
    document is removed. Columns: part, filter_order, step (int, from 1), and as
    long: kept (documents left after the step), removed (by it), redundant
    (fail its filter but were gone), unique_fails (fail no other filter),
    good_lost and toxic_lost (removed with label quality = 1 and toxic = 1), and
    shapley (removed by its filter, summed over all orders).

    NULL parts count as the empty string and NULL texts as empty. Rows with the
    same doc_id and text are equally early, so neither fails E by the other;
    rows without a doc_id come after all others. Of repeated labels any 1
    counts. Without documents the result is empty.
    """
    coalitions = range(1 << len(RULES))

    @F.arrow_udf("array<long>")
    def shares(worths: pa.Array) -> pa.Array:
        found = map(potentials, worths.to_pylist())
        return pa.array([[p[-1] - p[-1 ^ 1 << i] for i in range(len(RULES))] for p in found], pa.list_(pa.int64()))

    everything = len(coalitions) - 1
    games = failure_counts(docs, labels, part, doc_id, text).groupBy("part").agg(
        F.sum("n").alias("documents"), *(F.array(*(_removed(c, s) for s in coalitions)).alias(c) for c in ("n", "n_good", "n_toxic")))
    games = games.withColumn("shares", shares("n"))
    steps = F.array(*(F.struct(F.lit(order).alias("filter_order"), F.lit(step).alias("step"), F.lit(own).alias("own"), F.lit(earlier).alias("earlier"))
                      for order, step, own, earlier in orders(RULES)))
    worth = lambda name, coalition: F.get(name, coalition)
    added = lambda name: worth(name, F.col("own") + F.col("earlier")) - worth(name, F.col("earlier"))
    return (games.select("*", F.inline(steps)).select(
        "part", "filter_order", "step", (F.col("documents") - worth("n", F.col("own") + F.col("earlier"))).alias("kept"),
        added("n").alias("removed"), (worth("n", F.col("own")) - added("n")).alias("redundant"),
        (worth("n", F.lit(everything)) - worth("n", everything - F.col("own"))).alias("unique_fails"),
        added("n_good").alias("good_lost"), added("n_toxic").alias("toxic_lost"),
        F.get("shares", F.log2("own").cast("int")).alias("shapley")))
