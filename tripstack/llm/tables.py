"""Small results kept as written tables, so that Spark knows their size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstack.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in the shared folder and read back.

    Spark plans joins with it by the size of its files: it is broadcast below
    the session's threshold and shuffled above it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
