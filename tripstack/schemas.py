"""Canonical column lists and types of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 trip columns of a monthly file, in file order, with their canonical
# types. Files of later layouts store some of them with other types or name
# case; the scan conforms them to this list.
RAW_TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
RAW_TRIP_NAMES = [name for name, _ in RAW_TRIP_COLUMNS]

# Money columns converted to pesos and profiled at ingest, in file order.
PRICE_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

# Columns the scan adds to every row.
SCAN_EXTRA_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("source_year", T.IntegerType()),
    ("source_month", T.IntegerType()),
]

# Columns added by the derivation of calendar, duration and ratio fields.
DERIVED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("hour", T.IntegerType()),
    ("dayofweek", T.IntegerType()),
    ("day_name", T.StringType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("month_year", T.StringType()),
    ("duration_min", T.DoubleType()),
    ("tip_pct", T.DoubleType()),
    ("price_per_mile", T.DoubleType()),
]

CLEAN_COLUMNS: list[tuple[str, T.DataType]] = (
    RAW_TRIP_COLUMNS
    + [("source_file", T.StringType()), ("source_year", T.IntegerType())]
    + DERIVED_COLUMNS
)
CLEAN_NAMES = [name for name, _ in CLEAN_COLUMNS]
CLEAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEAN_COLUMNS])

# Fact table: (name, type) in load order. Decimal precisions follow the
# warehouse table definition.
FACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.LongType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("vendor_id", T.ShortType()),
    ("passenger_count", T.ShortType()),
    ("pu_location_id", T.ShortType()),
    ("do_location_id", T.ShortType()),
    ("ratecode_id", T.ShortType()),
    ("payment_type_id", T.ShortType()),
    ("hour", T.ShortType()),
    ("day_of_week", T.ShortType()),
    ("month", T.ShortType()),
    ("year", T.ShortType()),
    ("duration_min", T.DecimalType(8, 2)),
    ("trip_distance", T.DecimalType(8, 2)),
    ("extra", T.DecimalType(8, 2)),
    ("mta_tax", T.DecimalType(8, 2)),
    ("improvement_surcharge", T.DecimalType(8, 2)),
    ("congestion_surcharge", T.DecimalType(8, 2)),
    ("airport_fee", T.DecimalType(8, 2)),
    ("fare_amount", T.DecimalType(10, 2)),
    ("tip_amount", T.DecimalType(10, 2)),
    ("tip_pct", T.DecimalType(10, 2)),
    ("tolls_amount", T.DecimalType(10, 2)),
    ("total_amount", T.DecimalType(10, 2)),
    ("price_per_mile", T.DecimalType(12, 4)),
]
FACT_NAMES = [name for name, _ in FACT_COLUMNS]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_COLUMNS])

# The nine model features, in the order the model sees them, and the label.
ML_FEATURES = [
    "hour", "dayofweek", "PULocationID", "DOLocationID", "trip_distance",
    "passenger_count", "fare_amount", "RatecodeID", "duration_min",
]
ML_INT_FEATURES = ["hour", "dayofweek", "PULocationID", "DOLocationID",
                   "passenger_count", "RatecodeID"]
ML_LABEL = "tip_amount"


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])
