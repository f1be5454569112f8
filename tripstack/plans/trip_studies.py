"""Studies of the trips: reversals, demand, drift between files, and stored monthly summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators import anomalies
from tripstack.operators import month_summaries as ms
from tripstack.operators import reversals as rv
from tripstack.operators.forecast import fit_demand, forecast_month
from tripstack.operators.in_progress import trips_in_progress as in_progress
from tripstack.operators.value_drift import value_drift
from tripstack.plans import inputs
from tripstack.session import run_dir


def reversal_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reversal with the file of the trip it cancels; all other trips are written to ``out_dir``/trips."""
    out_dir = out_dir or run_dir(spark, "reversals")
    trips = inputs.trips(spark, tables_dir)
    matches = rv.reversal_matches(trips)
    matches.write.mode("overwrite").parquet(f"{out_dir}/matches")
    stored = spark.read.schema(matches.schema).parquet(f"{out_dir}/matches")
    rv.without_cancelled(trips, stored).write.mode("overwrite").parquet(f"{out_dir}/trips")
    return rv.reversal_pairs(stored)


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips of each pickup zone that are under way at once, per day."""
    return in_progress(inputs.clean(spark, tables_dir))


def monthly_sketches(spark: SparkSession, tables_dir: str, spans: Sequence[tuple[str, str]] = ms.DEFAULT_SPANS,
                     out_dir: str | None = None) -> DataFrame:
    """Store a summary per pickup month, and answer spans of months from these alone."""
    out_dir = out_dir or run_dir(spark, "month_summaries")
    months = ms.month_summaries(inputs.clean(spark, tables_dir))
    months.write.mode("overwrite").parquet(out_dir)
    return ms.summarize_spans(spark.read.schema(months.schema).parquet(out_dir), spans)


def zone_demand_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a pickup zone had far more or fewer trips than is typical for its weekday and hour."""
    months = inputs.trips(spark, tables_dir).select("source_year", "source_month").distinct()
    return anomalies.zone_demand_anomalies(inputs.clean(spark, tables_dir), months)


def monthly_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each monthly file's prices and distances lie from those of the file before."""
    return value_drift(inputs.trips(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str, month: dt.date | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Forecast every zone's trips for each hour of a month, by default the last that has a file.

    The fitted model is stored in ``out_dir`` and the forecast made from there.
    """
    if month is None:
        last = inputs.trips(spark, tables_dir).agg(F.max(F.struct("source_year", "source_month")).alias("last")).first().last
        month = dt.date(last.source_year, last.source_month, 1) if last else dt.date(2024, 12, 1)
    out_dir = out_dir or run_dir(spark, "demand_model")
    clean = inputs.clean(spark, tables_dir)
    model = fit_demand(clean, month)
    model.write.mode("overwrite").parquet(out_dir)
    return forecast_month(spark.read.schema(model.schema).parquet(out_dir), clean, month)
