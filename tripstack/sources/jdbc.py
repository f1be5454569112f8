"""Bulk append of warehouse tables into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                batch_size: int = 100_000, num_partitions: int | None = None) -> dict[str, int]:
    """Append each DataFrame to the table of the same name; return rows written.

    Rows are counted with an observation during the write itself, so the
    data is scanned once. Writes run in parallel per partition with batched
    inserts; ``num_partitions`` caps concurrent connections.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    written: dict[str, int] = {}
    for name, df in tables.items():
        obs = Observation(f"rows_{name}")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if num_partitions:
            out = out.coalesce(num_partitions)
        (out.write.mode("append").option("batchsize", batch_size)
         .jdbc(url, name, properties=properties or {}))
        written[name] = int(obs.get["rows"])
    return written
