"""Exact-size sampling and splitting: sizes, reproducibility, repartitioning, narrowing passes."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tripstack.operators import sampling
from tripstack.plans import inputs
from tripstack.sources.trips import ROW_KEY


@pytest.fixture(scope="module")
def trips(spark):
    return inputs.trips(spark, tables("sf0.01"), with_row_key=True).cache()


def _sizes(df):
    return {r["source_file"]: r["count"] for r in df.groupBy("source_file").count().collect()}


def test_limit_per_file_is_exact(trips):
    n = _sizes(trips)
    got = _sizes(sampling.sample_per_group(trips, ROW_KEY, ["source_file"], limit=300))
    assert got == {f: min(300, c) for f, c in n.items()}


def test_fraction_per_file_rounds_half_even(trips):
    n = _sizes(trips)
    got = _sizes(sampling.sample_per_group(trips, ROW_KEY, ["source_file"], frac=0.25))
    assert got == {f: round(0.25 * c) for f, c in n.items()}


def test_same_rows_whatever_the_partitioning(trips):
    a = sampling.sample_per_group(trips, ROW_KEY, ["source_file"], limit=200)
    b = sampling.sample_per_group(trips.repartition(13, "fare_amount"), ROW_KEY, ["source_file"], limit=200)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_narrowing_passes_choose_the_same_rows(trips, monkeypatch):
    direct = sampling.sample_per_group(trips, ROW_KEY, ["source_file"], limit=150).select(ROW_KEY).collect()
    monkeypatch.setattr(sampling, "EXACT_RANK_ROWS", 20)
    narrowed = sampling.sample_per_group(trips, ROW_KEY, ["source_file"], limit=150).select(ROW_KEY).collect()
    assert sorted(r[0] for r in direct) == sorted(r[0] for r in narrowed)


def test_split_is_disjoint_exact_and_independent_of_samples(trips):
    flagged = sampling.split_test(trips, ROW_KEY, 0.2).cache()
    n = trips.count()
    test = flagged.where("is_test").count()
    assert test == -(-n // 5) and flagged.count() == n
    sample = sampling.sample_per_group(trips, ROW_KEY, [], frac=0.2)
    overlap = flagged.where("is_test").join(sample, ROW_KEY, "left_semi").count()
    assert 0 < overlap < test  # differently salted choices are not the same rows


def test_copies_count_separately(spark):
    rows = spark.range(0, 1000).select(F.lit("f").alias("source_file"), F.lit(1).alias("v"),
                                       F.col("id").alias(ROW_KEY))
    got = sampling.sample_per_group(rows, ROW_KEY, ["source_file"], frac=0.3, tiebreak=["v"])
    assert got.count() == 300
