"""Mixing sources to target weights by hierarchical token budgets.

Weights are set on a tree (domain, language, source). A node's budget is
divided among its children by weight. A child that can't use its share, even
when repeated for the allowed number of epochs, leaves the rest to its
siblings, and only what all of them can't use reaches the parent's siblings.
A leaf then takes documents in a seeded order, whole epochs first, until its
budget is spent.

Everything runs as DataFrame operations. Documents are never sorted per
leaf: token sums over ranges of the seeded order find the range in which the
budget ends, and only that range is ordered to find the exact cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripstack.llm.tables import written
from tripstack.session import checkpointed

WORDS = r"[^\x20\x09-\x0D]+"
#: The order's range in which a budget ends is found in steps: 256 ranges, then 256 within one of them.
ORDER_RANGE_BITS = (8, 16)


def word_count(text: str = "text") -> Column:
    """Words in a text, 0 for NULL: a token measure that needs no tokenizer."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def _weight(path: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    """The weight set for a node, or 1."""
    known = [(key, value) for key, value in weights.items() if len(key) == len(path)]
    match = lambda key: reduce(Column.__and__, [F.col(c) == F.lit(k) for c, k in zip(path, key)])
    return F.coalesce(*[F.when(match(key), F.lit(float(value))) for key, value in known], F.lit(1.0))


def leaf_budgets(leaves: DataFrame, path: list[str], weights: dict[tuple[str, ...], float],
                 share: float, max_epochs: int) -> DataFrame:
    """``leaves`` (path columns, ``available``) with the ``budget`` of each leaf.

    Within siblings the budget follows a common level: each gets the smaller
    of its capacity and level times weight. Siblings are ordered by the level
    at which they fill up; of the levels that follow from "the first k are
    full", the right one is the largest.
    """
    nodes = leaves.agg((F.sum("available") * F.lit(float(share))).alias("budget"))
    for depth in range(1, len(path) + 1):
        level = path[:depth]
        children = (leaves.groupBy(*level).agg((F.sum("available") * F.lit(float(max_epochs))).alias("capacity"))
                    .withColumn("weight", _weight(level, weights)).where("weight > 0"))
        parents = nodes.select(*level[:-1], F.col("budget").alias("parent_budget"))
        children = children.join(parents, level[:-1]) if depth > 1 else children.join(parents)
        siblings = W.partitionBy(*level[:-1]) if depth > 1 else W.partitionBy(F.lit(0))
        filling = siblings.orderBy(F.col("capacity") / F.col("weight"), level[-1])
        full = F.coalesce(F.sum("capacity").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
        nodes = (children.withColumn("level", (F.col("parent_budget") - full) / open_weight)
                 .withColumn("level", F.max("level").over(siblings))
                 .select(*level, F.least("capacity", F.col("level") * F.col("weight")).alias("budget")))
    return leaves.join(nodes, path)


def _order(seed: int, epoch: str, doc_id: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(epoch), F.col(doc_id))


def mixing_plan(rows: DataFrame, path: list[str], weights: dict[tuple[str, ...], float],
                share: float, max_epochs: int, seed: int, min_epochs: int = 0) -> DataFrame:
    """One row per leaf: available tokens, budget, whole epochs, and where the last epoch ends.

    ``rows`` holds the path columns, ``doc_id`` and ``tokens``.
    """
    leaves = written(rows.groupBy(*path).agg(F.sum("tokens").alias("available")), "mixing-leaves")
    budgets = leaf_budgets(leaves, path, weights, share, max_epochs)
    budgets = budgets.withColumn("budget", F.greatest("budget", F.col("available") * F.lit(float(min_epochs))))
    plan = written(budgets.withColumn("epochs", F.floor(F.col("budget") / F.col("available")).cast("long"))
                   .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("available")), "mixing-budgets")
    order = _order(seed, "epochs", "doc_id").alias("order")
    inside = (rows.join(plan.select(*path, "epochs", "rest"), path)
              .select(*path, "rest", "tokens", order, F.lit(0).cast("long").alias("before")))
    along = W.partitionBy(*path).orderBy("range")
    for bits in ORDER_RANGE_BITS:
        inside = inside.withColumn("range", F.shiftright("order", 64 - bits))
        last_range = (inside.groupBy(*path, "range", "rest", "before").agg(F.sum("tokens").alias("held"))
                      .withColumn("reached", F.col("before") + F.sum("held").over(along))
                      .withColumn("start", F.col("reached") - F.col("held"))
                      .where("start <= rest and rest < reached").select(*path, "range", "start"))
        inside = (inside.join(written(last_range, "mixing-ranges"), [*path, "range"])
                  .select(*path, "rest", "tokens", "order", F.col("start").alias("before")))
    inside = inside.withColumn("reached", F.col("before") + F.sum("tokens").over(W.partitionBy(*path).orderBy("order")))
    cuts = inside.where("reached > rest").groupBy(*path).agg(F.min("order").alias("cut"))
    return written(plan.join(cuts, path, "left").drop("rest"), "mixing-plan")


def mix_sources(docs: DataFrame, tree: dict[str, Column], weights: dict[tuple[str, ...], float],
                share: float, max_epochs: int = 1, seed: int = 7, tokens: Column | None = None,
                doc_id: str = "doc_id", min_epochs: int = 0) -> DataFrame:
    """The chosen documents, all columns kept, once per ``epoch`` (from 0) in which they are used.

    ``tree`` names the levels from the top and gives an expression for each;
    NULL is a node of its own called ``unknown``. ``weights`` maps a path of
    names to its weight among its siblings; the others weigh 1, and a weight
    of 0 leaves a branch out. ``share`` is the total budget as a share of all
    tokens; ``tokens`` counts a row's tokens (words by default). With
    ``min_epochs`` every leaf of a weight above 0 is used so often at least,
    even beyond its budget: 1 keeps every document.

    Otherwise a leaf never exceeds its budget. Rows without tokens are left out. Rows
    with the same doc_id are chosen together. A column named ``epoch`` is
    replaced. An empty table gives an empty result.
    """
    own = {f"_mix_{name}": F.coalesce(value.cast("string"), F.lit("unknown")) for name, value in tree.items()}
    path = list(own)
    count = word_count() if tokens is None else tokens
    rows = (docs.select(*[value.alias(name) for name, value in own.items()], F.col(doc_id).alias("doc_id"),
                        count.alias("tokens")).where("tokens > 0").transform(checkpointed))
    plan = mixing_plan(rows, path, weights, share, max_epochs, seed, min_epochs).select(
        *path, F.col("epochs").alias("_mix_epochs"), F.col("cut").alias("_mix_cut"))
    chosen = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_mix_epochs")),
                      lambda e: (e < F.col("_mix_epochs")) | F.coalesce(F.col("_mix_order") < F.col("_mix_cut"), F.lit(False)))
    return (docs.withColumns(own).where(count > 0).join(plan, path)
            .withColumn("_mix_order", _order(seed, "_mix_epochs", doc_id))
            .withColumn("epoch", F.explode(chosen))
            .drop(*path, "_mix_epochs", "_mix_cut", "_mix_order"))
