"""Doubles become decimals rounded half away from zero, computed here from their shortest text."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tripstack.functions.numeric import to_decimal_checked


def test_rounds_the_shortest_text_half_away_from_zero(spark):
    rng = random.Random(7)
    values = [1.005, 2.675, 0.125, -0.125, 1e-05, 0.0, 0.5, -0.5, 0.015, 0.045, 12.516666666666667, 99999.99, -99999.99]
    values += [rng.randint(-10 ** 7, 10 ** 7) / 1000 for _ in range(3000)] + [rng.uniform(-1e5, 1e5) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (2, 4):
        found = [r[0] for r in df.select(to_decimal_checked("x", 14, places, "x")).collect()]
        assert found == [Decimal(repr(v)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) for v in values]


def test_overflow_raises(spark):
    df = spark.createDataFrame([(1e7,)], "x double")
    with pytest.raises(Exception):
        df.select(to_decimal_checked("x", 8, 2, "x")).collect()
    big = spark.createDataFrame([(1e300,)], "x double")
    with pytest.raises(Exception):
        big.select(to_decimal_checked("x", 8, 2, "x")).collect()


def test_nulls_stay_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(to_decimal_checked("x", 8, 2, "x").alias("d")).first()["d"] is None
