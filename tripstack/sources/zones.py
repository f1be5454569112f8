"""The taxi-zone lookup as the zone dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_DIM_SCHEMA = T.StructType([
    T.StructField("zone_id", T.ShortType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

MISSING_TEXT = "N/A"


def _na_to_null(c: Column) -> Column:
    return F.when(c == F.lit(MISSING_TEXT), F.lit(None)).otherwise(c)


def conform_zones(df: DataFrame) -> DataFrame:
    """Rename the four lookup columns by position; exactly 'N/A' becomes NULL.

    Every other text is kept byte for byte. Zone names are not keys: rows
    that share a name stay separate.
    """
    c = df.columns
    return df.select(
        F.col(f"`{c[0]}`").cast("short").alias("zone_id"),
        _na_to_null(F.col(f"`{c[1]}`").cast("string")).alias("borough"),
        _na_to_null(F.col(f"`{c[2]}`").cast("string")).alias("zone"),
        _na_to_null(F.col(f"`{c[3]}`").cast("string")).alias("service_zone"),
    )


def scan_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zone dimension from the Parquet lookup table."""
    return conform_zones(spark.read.parquet(path))


def scan_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone dimension from the published header CSV (LocationID, Borough, Zone, service_zone)."""
    raw = (spark.read.option("header", True)
           .schema("LocationID long, Borough string, Zone string, service_zone string")
           .csv(path))
    return conform_zones(raw)


# DuckDB statement of the zone dimension.
SCAN_ZONES_SQL = (
    "SELECT CAST(LocationID AS SMALLINT) AS zone_id, "
    "CASE WHEN Borough = 'N/A' THEN NULL ELSE Borough END AS borough, "
    "CASE WHEN Zone = 'N/A' THEN NULL ELSE Zone END AS zone, "
    "CASE WHEN service_zone = 'N/A' THEN NULL ELSE service_zone END AS service_zone "
    "FROM zone_lookup")
