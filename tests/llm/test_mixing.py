import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from tripstack.llm.mixing import leaf_budgets, mix_sources


def budgets(spark, leaves, weights, share, epochs=1):
    table = spark.createDataFrame([(*k.split("/"), v) for k, v in leaves.items()], "d string, l string, s string, available long")
    return {f"{r.d}/{r.l}/{r.s}": r.budget for r in leaf_budgets(table, ["d", "l", "s"], weights, share, epochs).collect()}


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = {"a/x/1": 10, "a/x/2": 1000, "a/y/1": 1000, "b/x/1": 2010}
    found = budgets(spark, leaves, {}, 0.5)
    assert found == pytest.approx({"a/x/1": 10, "a/x/2": 492.5, "a/y/1": 502.5, "b/x/1": 1005})


def test_a_full_branch_leaves_the_rest_to_its_parents_siblings(spark):
    found = budgets(spark, {"a/x/1": 10, "a/x/2": 20, "a/y/1": 1000, "b/x/1": 970}, {("a",): 3.0, ("b",): 1.0}, 0.5)
    assert found == pytest.approx({"a/x/1": 10, "a/x/2": 20, "a/y/1": 720, "b/x/1": 250})


def test_weights_of_zero_and_budgets_beyond_everything(spark):
    found = budgets(spark, {"a/x/1": 10, "a/x/2": 20, "b/x/1": 30}, {("b",): 0.0}, 5.0, epochs=2)
    assert found == pytest.approx({"a/x/1": 20, "a/x/2": 40})


def mixed(docs, **settings):
    tree = {"domain": F.lit("web"), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, tree, {}, **settings)


def test_each_leaf_fills_its_budget_but_never_exceeds_it(spark):
    docs = documents(spark, ["one two three"] * 200, source="big").union(
        documents(spark, ["one two three"] * 20, first_id=1000, source=None))
    used = {r.source: (r.n, r.last) for r in mixed(docs, share=0.5, max_epochs=3).groupBy("source").agg(
        F.count("*").alias("n"), F.max("epoch").alias("last")).collect()}
    assert used == {"big": (55, 0), None: (55, 2)}


def test_choice_is_reproducible_and_a_prefix(spark):
    docs = documents(spark, [" ".join("w" * (i % 7 + 1)) for i in range(300)])
    small = {r.doc_id for r in mixed(docs, share=0.2).collect()}
    large = {r.doc_id for r in mixed(docs.repartition(5), share=0.4).collect()}
    assert 0 < len(small) < len(large) and small < large


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, [None, "", " ", "a b", "a b"], lang=None).withColumn("epoch", F.lit("old")).withColumn("tokens", F.lit(9))
    found = mixed(docs, share=1.0)
    assert sorted(r.doc_id for r in found.collect()) == [3, 4] and sorted(found.columns) == sorted(docs.columns)
    assert mixed(docs.limit(0), share=1.0).count() == 0
