"""The cleaning rule and its retention report."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.functions.calendar import duration_minutes
from tripstack.operators.derive import derive_trip_fields, derived_fields_sql
from tripstack.schemas import CLEAN_NAMES, RAW_TRIP_NAMES
from tripstack.sources.trips import SCAN_TRIPS_SQL


@dataclass(frozen=True)
class CleaningRule:
    """Validity bounds of a clean trip; every bound is inclusive."""
    fare_min: float = 0.0
    fare_max: float = 500.0
    distance_min: float = 0.001
    distance_max: float = 200.0
    duration_min: float = 1.0
    duration_max: float = 300.0
    year_min: int = 2022
    year_max: int = 2024

    def parts(self, pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> dict[str, Column]:
        """The rule's six parts by name; each is NULL where an operand is."""
        duration = duration_minutes(pickup, dropoff)
        # The year bound as a pickup-time range: a plain comparison on a
        # stored column, which reaches the Parquet scan as a pushed filter.
        first = F.make_timestamp_ntz(F.lit(self.year_min), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        after = F.make_timestamp_ntz(F.lit(self.year_max + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        needed = ("tip_amount", "PULocationID", "DOLocationID", "payment_type", "RatecodeID")
        return {
            "fare": F.col("fare_amount").between(self.fare_min, self.fare_max),
            "passengers": F.col("passenger_count") > 0,
            "distance": F.col("trip_distance").between(self.distance_min, self.distance_max),
            "duration": duration.between(self.duration_min, self.duration_max),
            "period": (F.col(pickup) >= first) & (F.col(pickup) < after),
            "missing": reduce(Column.__and__, [F.col(c).isNotNull() for c in needed]),
        }

    def condition(self, pickup: str = "tpep_pickup_datetime",
                  dropoff: str = "tpep_dropoff_datetime") -> Column:
        """True for rows to keep; NULL for rows with NULL operands, which a
        filter drops. Left as a plain conjunction so its comparisons on
        stored columns can be pushed into the scan."""
        return reduce(Column.__and__, self.parts(pickup, dropoff).values())


DEFAULT_RULE = CleaningRule()


def clean_trips(trips: DataFrame, rule: CleaningRule = DEFAULT_RULE,
                keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows that pass the rule, with derived fields; no dedup or imputation.

    The filter is one predicate over raw columns, so its plain comparisons
    reach the Parquet scan as pushed filters. ``keep_extra`` names columns
    beyond the clean layout to carry along (for example a row key).
    """
    kept = trips.where(rule.condition())
    derived = derive_trip_fields(kept)
    return derived.select(*CLEAN_NAMES, *keep_extra)


def rejected_trips(trips: DataFrame, rule: CleaningRule = DEFAULT_RULE) -> DataFrame:
    """Every row that cleaning drops, once, with the names of all parts of the rule it fails."""
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(part, F.lit(False)), F.lit(name)) for name, part in rule.parts().items()]))
    return trips.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def cleaning_reject_counts(rejects: DataFrame, rule: CleaningRule = DEFAULT_RULE) -> DataFrame:
    """Per part of the rule: rows that fail it, rows that fail nothing else, and the latter's fares."""
    alone = F.size("failed_rules") == 1
    counts = rejects.select(F.explode("failed_rules").alias("rule"), alone.alias("alone"), "fare_amount").groupBy("rule").agg(
        F.count("*").alias("failed_rows"), F.count_if("alone").alias("only_rows"),
        F.sum(F.when(F.col("alone"), F.col("fare_amount").cast("decimal(18,2)"))).alias("only_fare"))
    names = rejects.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in rule.parts()])).alias("rule"))
    return names.join(counts, "rule", "left").select("rule", *[
        F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
        for c, kind in (("failed_rows", "long"), ("only_rows", "long"), ("only_fare", "decimal(18,2)"))])


def cleaning_retention(trips: DataFrame, rule: CleaningRule = DEFAULT_RULE) -> DataFrame:
    """rows_in, rows_out and pct_retained (1 decimal) in one aggregate."""
    agg = trips.agg(F.count(F.lit(1)).alias("rows_in"),
                    F.count_if(rule.condition()).alias("rows_out"))
    pct = F.when(F.col("rows_in") > 0,
                 F.round(F.col("rows_out") / F.col("rows_in") * 100.0, 1))
    return agg.select("rows_in", "rows_out", pct.cast("double").alias("pct_retained"))


def clean_condition_sql(p: str = "tpep_pickup_datetime", d: str = "tpep_dropoff_datetime") -> str:
    return (f"fare_amount BETWEEN 0 AND 500 AND passenger_count > 0 "
            f"AND trip_distance BETWEEN 0.001 AND 200 "
            f"AND (epoch_us({d}) - epoch_us({p})) / CAST(60000000.0 AS DOUBLE) BETWEEN 1 AND 300 "
            f"AND year({p}) BETWEEN 2022 AND 2024 AND tip_amount IS NOT NULL "
            f"AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL "
            f"AND payment_type IS NOT NULL AND RatecodeID IS NOT NULL")


def _clean_sql() -> str:
    raw = ", ".join(RAW_TRIP_NAMES)
    return (f"WITH trips AS ({SCAN_TRIPS_SQL}) SELECT {raw}, source_file, source_year, "
            f"{derived_fields_sql()} FROM trips WHERE {clean_condition_sql()}")


# DuckDB statement of the clean table, used as a view by report checks.
CLEAN_TRIPS_SQL = _clean_sql()

# DuckDB statement of the retention report.
CLEANING_RETENTION_SQL = (
    "WITH trips AS (" + SCAN_TRIPS_SQL + ") "
    "SELECT CAST(count(*) AS BIGINT) AS rows_in, "
    "CAST(count(*) FILTER (WHERE " + clean_condition_sql() + ") AS BIGINT) AS rows_out, "
    "CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE " + clean_condition_sql()
    + ") * CAST(100.0 AS DOUBLE) / count(*), 1) END AS pct_retained FROM trips")
