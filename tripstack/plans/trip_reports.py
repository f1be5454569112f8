"""Profiles, exploration tables and spreadsheet reports as jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators import explore, profile, reports
from tripstack.operators.clean import cleaning_reject_counts, rejected_trips
from tripstack.operators.clean import cleaning_retention as _retention
from tripstack.plans import inputs
from tripstack.session import run_dir



def scan_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip rows of both layouts in the canonical schema."""
    return inputs.trips(spark, tables_dir)


def scan_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.zones(spark, tables_dir)


def derive_trip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = inputs.derived(spark, tables_dir)
    return d.select("source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                    "fare_amount", "tip_amount", "trip_distance", "hour", "dayofweek", "day_name",
                    "month", "year", "month_year", "duration_min", "tip_pct", "price_per_mile")


def cleaning_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _retention(inputs.trips(spark, tables_dir))


def file_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.file_shape(inputs.layouts(spark, tables_dir))


def null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_percentages(inputs.layouts(spark, tables_dir))


def describe_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_prices(inputs.layouts(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(inputs.trips(spark, tables_dir))


def approx_column_distincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_column_distincts(inputs.trips(spark, tables_dir))


def duplicate_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_rows_by_file(inputs.trips(spark, tables_dir))


def file_period_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.file_period_mismatch(inputs.trips(spark, tables_dir))


def clipped_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.clipped_histograms(inputs.trips(spark, tables_dir))


def column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.column_medians(inputs.trips(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.weekday_hour_heatmap(inputs.derived(spark, tables_dir))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.monthly_revenue_trend(inputs.derived(spark, tables_dir))


def top_zones_by_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.top_zones_by_fare(inputs.trips(spark, tables_dir), inputs.zones(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.correlation_matrix(inputs.trips(spark, tables_dir))


def quality_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quality_findings(inputs.trips(spark, tables_dir))


def conditional_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conditional_totals(inputs.trips(spark, tables_dir))


def enrich_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = reports.enrich_zones(inputs.trips(spark, tables_dir), inputs.zones(spark, tables_dir))
    return e.select("source_file", "tpep_pickup_datetime", "PULocationID", "DOLocationID",
                    "fare_amount", "tip_amount", "pickup_zone", "pickup_borough",
                    "dropoff_zone", "dropoff_borough")


def zone_reverse_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_reverse_lookup(inputs.zones(spark, tables_dir))


def borough_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_summary(
        reports.enrich_zones(inputs.derived(spark, tables_dir), inputs.zones(spark, tables_dir)))


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_demand(inputs.derived(spark, tables_dir))


def route_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_matrix(
        reports.enrich_zones(inputs.trips(spark, tables_dir), inputs.zones(spark, tables_dir)))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix(inputs.trips(spark, tables_dir))


def zone_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_revenue_summary(inputs.trips(spark, tables_dir), inputs.zones(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_kpis(inputs.trips(spark, tables_dir))


def sliced_pivot(spark: SparkSession, tables_dir: str, years=None, boroughs=None,
                 payment_types=None) -> DataFrame:
    enriched = reports.enrich_zones(inputs.derived(spark, tables_dir), inputs.zones(spark, tables_dir))
    return reports.sliced_pivot(enriched, years, boroughs, payment_types)


def zone_report(spark: SparkSession, tables_dir: str, zone: str | None = None,
                year_from: int = 2022, year_to: int = 2024) -> DataFrame:
    """Drill-down for ``zone``; by default the named zone with the most fare revenue."""
    zones = inputs.zones(spark, tables_dir)
    derived = inputs.derived(spark, tables_dir)
    if zone is None:
        named = zones.where(F.col("zone").isNotNull())
        of_named = derived.join(named, F.col("PULocationID") == F.col("zone_id"), "left_semi")
        first = reports.zone_revenue_summary(of_named, named, top=1).first()
        zone = first["pickup_zone"] if first is not None else ""
    return reports.zone_report(derived, zones, zone, year_from, year_to)


def zone_report_by_id(spark: SparkSession, tables_dir: str, zone_ids: list[int] | None = None,
                      year_from: int = 2022, year_to: int = 2024) -> DataFrame:
    """Drill-down for every zone, or for the given ids; zones that share a name stay separate."""
    zones = inputs.zones(spark, tables_dir)
    if zone_ids is not None:
        zones = zones.where(F.col("zone_id").isin(list(zone_ids)))
    return reports.report_on_zones(inputs.derived(spark, tables_dir), zones, year_from, year_to)


def column_top_values(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most frequent values of every raw trip column."""
    return profile.column_top_values(inputs.trips(spark, tables_dir), top)


def cleaning_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why cleaning drops trips, per part of its rule; the dropped rows are kept in ``rejected_trips``."""
    path = f"{out_dir or run_dir(spark, 'cleaning')}/rejected_trips"
    rejects = rejected_trips(inputs.trips(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(path)
    return cleaning_reject_counts(spark.read.schema(rejects.schema).parquet(path))


def approx_tip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tripstack.operators.approx import approx_tip_quantiles as _q
    return _q(inputs.clean(spark, tables_dir))


def approx_route_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tripstack.operators.approx import approx_route_cardinality as _r
    return _r(inputs.clean(spark, tables_dir))


def late_row_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips and revenue per pickup month, and the part delivered in later files."""
    return profile.late_row_impact(inputs.clean(spark, tables_dir))


def pivot_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pivot_subtotals(inputs.trips(spark, tables_dir), inputs.zones(spark, tables_dir))
