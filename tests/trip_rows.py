"""Small trip tables built by the tests (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstack.schemas import RAW_TRIP_COLUMNS, struct_of

BASE = dict(
    VendorID=1, tpep_pickup_datetime=dt.datetime(2023, 3, 6, 8, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2023, 3, 6, 8, 12, 30), passenger_count=1.0, trip_distance=2.5,
    RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=132, DOLocationID=138, payment_type=1,
    fare_amount=16.0, extra=0.0, mta_tax=0.5, tip_amount=3.0, tolls_amount=0.0,
    improvement_surcharge=0.3, total_amount=19.8, congestion_surcharge=0.0, airport_fee=0.0,
)

SCHEMA = struct_of(RAW_TRIP_COLUMNS + [("source_file", T.StringType()), ("case", T.StringType())])


def trip(case: str, source_file: str = "taxi_trips_2023-03.parquet", **changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    row["source_file"] = source_file
    row["case"] = case
    return row


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows in the canonical trip layout plus a ``case`` label, with derived period columns."""
    from tripstack.functions.calendar import period_of_file
    names = [f.name for f in SCHEMA.fields]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMA)
    return df.withColumns(period_of_file("source_file"))
