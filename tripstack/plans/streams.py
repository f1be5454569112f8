"""Streaming jobs over a tables folder used as the landing folder.

Each trip table is one layout of monthly files. A job streams the files
with ``availableNow`` (process what has landed, then stop) and returns the
resulting table. Output and checkpoint lie in ``out_dir``: a later run with
the same folder goes on where the last one stopped. Without one, the job
starts afresh in a new folder under the shared folder. ``max_files`` limits
the files of a micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstack.schemas import RAW_TRIP_COLUMNS, struct_of
from tripstack.session import run_dir
from tripstack.sources import files
from tripstack.sources.tables import TRIP_TABLES, table_path
from tripstack.streaming import repeats
from tripstack.streaming import trip_stream as ts


def table_layouts(spark: SparkSession, tables_dir: str) -> list[ts.Layout]:
    """One layout per trip table: a table stored as a single file is watched
    in the tables folder by its name; a table stored as a folder of part
    files is watched as its own folder."""
    layouts = []
    for name in TRIP_TABLES:
        path = table_path(tables_dir, name)
        if files.list_names(spark, path) and not files.is_file(spark, path):
            layouts.append(ts.Layout("*.parquet", path, folder=path))
        else:
            layouts.append(ts.Layout(f"{name}.parquet", path, folder=tables_dir))
    return layouts


def _stream(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return ts.trip_stream(spark, None, table_layouts(spark, tables_dir), max_files_per_trigger=max_files)


def trip_file_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    base = out_dir or run_dir(spark, "stream_ingest")
    ts.ingest_raw(_stream(spark, tables_dir, max_files), f"{base}/trips", f"{base}/checkpoint")
    schema = struct_of([*RAW_TRIP_COLUMNS, ("source_file", T.StringType()), ("period", T.StringType())])
    return spark.read.schema(schema).parquet(f"{base}/trips")


def stream_revenue_by_pickup_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    base = out_dir or run_dir(spark, "stream_revenue")
    ts.revenue_by_pickup_month(_stream(spark, tables_dir, max_files), f"{base}/out", f"{base}/checkpoint")
    return ts.stream_revenue_result(spark, f"{base}/out")


def stream_hourly_pickups(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    base = out_dir or run_dir(spark, "stream_hourly")
    ts.hourly_pickups(_stream(spark, tables_dir, max_files), f"{base}/out", f"{base}/checkpoint")
    return ts.hourly_pickups_result(spark, f"{base}/out")


def stream_file_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    base = out_dir or run_dir(spark, "stream_validation")
    ts.file_validation(_stream(spark, tables_dir, max_files), f"{base}/out", f"{base}/checkpoint")
    return ts.file_validation_result(spark, f"{base}/out")


def stream_warehouse_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    base = out_dir or run_dir(spark, "stream_warehouse")
    ts.load_warehouse(_stream(spark, tables_dir, max_files), f"{base}/out", f"{base}/checkpoint")
    return ts.warehouse_load_result(spark, f"{base}/out")


def stream_repeated_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None, remember: dt.timedelta | None = None) -> DataFrame:
    """Keep one copy of every trip record and report those that came more than once, over all files so far."""
    base = out_dir or run_dir(spark, "stream_repeats")
    repeats.separate_repeats(_stream(spark, tables_dir, max_files), f"{base}/out", f"{base}/checkpoint", remember)
    return repeats.repeated_trips(spark, f"{base}/out")
