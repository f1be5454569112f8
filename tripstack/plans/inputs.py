"""Shared readers of a tables folder for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.operators.clean import clean_trips
from tripstack.operators.derive import derive_trip_fields
from tripstack.operators.warehouse import build_fact
from tripstack.sources.tables import table_path, trip_paths
from tripstack.sources.trips import scan_trips
from tripstack.sources.zones import scan_zones


def trips(spark: SparkSession, tables_dir: str, with_row_key: bool = False) -> DataFrame:
    return scan_trips(spark, trip_paths(tables_dir), with_row_key=with_row_key)


def derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive_trip_fields(trips(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str, with_row_key: bool = False) -> DataFrame:
    keep = ("_row_key",) if with_row_key else ()
    return clean_trips(trips(spark, tables_dir, with_row_key), keep_extra=keep)


def fact(spark: SparkSession, tables_dir: str, with_ids: bool = False) -> DataFrame:
    return build_fact(clean(spark, tables_dir), with_ids=with_ids)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_zones(spark, table_path(tables_dir, "zone_lookup"))


def layouts(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Each trip table as delivered, in its own layout."""
    return [spark.read.parquet(p) for p in trip_paths(tables_dir)]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
