"""Where the input tables live.

A tables folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of part files). Monthly trip files come in two layouts,
each stored as its own table.
"""

from __future__ import annotations

TRIP_TABLES = ("trip_records", "trip_records_v2")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def trip_paths(tables_dir: str) -> list[str]:
    return [table_path(tables_dir, name) for name in TRIP_TABLES]


def read_table(spark, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name))
