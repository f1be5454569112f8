"""A small summary of each month, from which any span of months can be answered.

Counts add up; tip quantiles come from KLL sketches and distinct routes from
theta sketches. Both kinds merge, so the summary of a span is made from those
of its months, with the same error as if all its trips had been read at once.
A route that occurs in several months counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketches: ranks are off by about 0.35 %.
KLL_K = 800
#: Log2 of the size of the route sketches: counts are off by about 0.8 %.
THETA_LG = 14
QUANTILES = (0.25, 0.5, 0.75, 0.9)
DEFAULT_SPANS = (("2022-01", "2022-12"), ("2023-01", "2023-12"), ("2024-01", "2024-12"), ("2022-01", "2024-12"))


def month_summaries(clean: DataFrame) -> DataFrame:
    """Per pickup month (``month_year``, 'yyyy-MM'): ``trips`` and the sketches ``tips`` and ``routes``.

    Trips without a tip or without one of the two zones count as trips only.
    """
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                   F.xxhash64("PULocationID", "DOLocationID"))
    return clean.groupBy("month_year").agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("tip_amount", KLL_K).alias("tips"),
        F.theta_sketch_agg(route, THETA_LG).alias("routes"))


def summarize_spans(months: DataFrame, spans: Sequence[tuple[str, str]] = DEFAULT_SPANS) -> DataFrame:
    """Trips, tip quantiles and distinct routes of each span (first and last month) that has trips.

    ``months`` holds ``month_summaries``; no trips are read.
    """
    asked = months.sparkSession.createDataFrame(list(spans), "first_month string, last_month string").distinct()
    inside = months.join(F.broadcast(asked), F.col("month_year").between(F.col("first_month"), F.col("last_month")))
    merged = inside.groupBy("first_month", "last_month").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("tips", KLL_K).alias("tips"),
        F.theta_union_agg("routes", THETA_LG).alias("routes"))
    quantile = lambda q: F.when(F.kll_sketch_get_n_double("tips") > 0, F.kll_sketch_get_quantile_double("tips", F.lit(q)))
    return merged.select("first_month", "last_month", "trips", *(quantile(q).alias(f"p{round(100 * q)}") for q in QUANTILES),
                         F.theta_sketch_estimate("routes").alias("routes"))
