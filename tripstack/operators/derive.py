"""Calendar fields, duration and ratios for every trip row, no filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstack.functions.calendar import calendar_fields, duration_minutes
from tripstack.functions.ratios import price_per_mile, tip_pct


def derive_trip_fields(trips: DataFrame, pickup: str = "tpep_pickup_datetime",
                       dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Add hour, dayofweek, day_name, month, year, month_year, duration_min,
    tip_pct and price_per_mile.

    Calendar fields are NULL when the pickup is NULL; the duration is signed
    and unrounded. tip_pct is 0 unless the fare is above 0, and
    price_per_mile is 0 unless the distance is above 0.
    """
    fields = calendar_fields(pickup)
    fields["duration_min"] = duration_minutes(pickup, dropoff)
    fields["tip_pct"] = tip_pct()
    fields["price_per_mile"] = price_per_mile()
    return trips.withColumns(fields)


def derived_fields_sql(p: str = "tpep_pickup_datetime", d: str = "tpep_dropoff_datetime") -> str:
    """The derived fields as DuckDB select items."""
    return ", ".join([
        f"CAST(hour({p}) AS INTEGER) AS hour",
        f"CAST(isodow({p}) - 1 AS INTEGER) AS dayofweek",
        f"dayname({p}) AS day_name",
        f"CAST(month({p}) AS INTEGER) AS month",
        f"CAST(year({p}) AS INTEGER) AS year",
        f"strftime({p}, '%Y-%m') AS month_year",
        f"(epoch_us({d}) - epoch_us({p})) / CAST(60000000.0 AS DOUBLE) AS duration_min",
        "CASE WHEN fare_amount > 0 THEN round_even(tip_amount / fare_amount * CAST(100.0 AS DOUBLE) * CAST(100.0 AS DOUBLE), 0) / CAST(100.0 AS DOUBLE)"
        " WHEN fare_amount IS NULL OR fare_amount <= 0 THEN CAST(0.0 AS DOUBLE) END AS tip_pct",
        "CASE WHEN trip_distance > 0 THEN round_even(fare_amount / trip_distance * CAST(10000.0 AS DOUBLE), 0) / CAST(10000.0 AS DOUBLE)"
        " WHEN trip_distance IS NULL OR trip_distance <= 0 THEN CAST(0.0 AS DOUBLE) END AS price_per_mile",
    ])


def _derive_sql() -> str:
    from tripstack.sources.trips import SCAN_TRIPS_SQL
    return (f"WITH trips AS ({SCAN_TRIPS_SQL}), d AS (SELECT *, {derived_fields_sql()} FROM trips) "
            "SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, fare_amount, "
            "tip_amount, trip_distance, hour, dayofweek, day_name, month, year, month_year, duration_min, "
            "tip_pct, price_per_mile FROM d")


# DuckDB statement of the derived fields over all trips.
DERIVE_TRIP_FIELDS_SQL = _derive_sql()
