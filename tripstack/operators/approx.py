"""Sketch-based approximate aggregates: quantiles and distinct counts.

Both sketches merge per task (map-side partial aggregation) and have a
fixed size per group, so a hot zone or month costs the same memory as a
quiet one and no group is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the sketch's register count: relative standard error about
# 1.04 / sqrt(2^14) = 0.8%.
HLL_LG_K = 14


def distinct_sketch(c: Column, dtype: T.DataType, lg_k: int = HLL_LG_K) -> Column:
    """HLL sketch of the distinct non-NULL values of a column.

    Integers are sketched as they are; other values by a 64-bit hash, since
    the sketch would pass over empty text, with -0.0 folded into 0.0 so that
    the count agrees with SQL DISTINCT. The sketch is a compact binary buffer merged per task.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = c
    else:
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        value = F.when(c.isNotNull(), F.xxhash64(c))
    return F.hll_sketch_agg(value, lg_k)


def approx_distinct(c: Column, dtype: T.DataType, lg_k: int = HLL_LG_K) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(c, dtype, lg_k))

TIP_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_tip_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per pickup zone: exact trip count and tip quantiles within 1/accuracy rank error.

    ``percentile_approx`` uses a Greenwald-Khanna summary whose rank error
    is at most n / accuracy; the default 1000 gives 0.1% of n.
    """
    agg = clean.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("tip_amount", list(TIP_QUANTILES), accuracy).alias("_q"))
    return agg.select("PULocationID", "trips",
                      *[F.col("_q")[i].cast("double").alias(f"p{int(q * 100)}")
                        for i, q in enumerate(TIP_QUANTILES)]).orderBy("PULocationID")


def approx_route_cardinality(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per pickup month: exact trips and a HyperLogLog estimate of distinct routes."""
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                   F.xxhash64("PULocationID", "DOLocationID"))
    return (clean.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(route, lg_k)).cast("long").alias("routes"))
            .orderBy("year", "month"))
