"""Keeping one copy of every trip record of a stream, and setting repeats aside.

The table of kept trips is also the memory of the stream. It lies in folders
by pickup month, and equal records have equal pickup times, so a micro-batch
reads back only the months it holds trips of. No state store has to hold
every record ever seen.

A micro-batch writes its own folder and replaces it if it is replayed, and
it looks only at batches before its own. So a stop at any point neither loses
nor repeats a trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_NAMES, struct_of
from tripstack.sources.trips import SCAN_TRIPS_SQL
from tripstack.streaming.trip_stream import BATCH_COLUMN, run_stream

KEPT, REPEATED = "kept", "repeated"
SCHEMA = struct_of([
    *RAW_TRIP_COLUMNS, ("source_file", T.StringType()), ("kept_batch", T.LongType()), ("kept_file", T.StringType()),
    ("arrived_at", T.TimestampType()), (BATCH_COLUMN, T.LongType()), ("part", T.StringType()), ("pickup_month", T.IntegerType())])
#: Copies of one record in one file are written out in blocks of this size.
COPIES_PER_BLOCK = 10_000


def separate_repeats(stream: DataFrame, out_dir: str, checkpoint_dir: str, remember: dt.timedelta | None = None,
                     available_now: bool = True):
    """Write the first copy of every record to the part ``kept``, and all others to ``repeated``.

    Copies agree in all trip columns, where NULL equals NULL; the file they
    came in doesn't matter. Of copies in one batch, one from the first file by
    name is kept. Every repeat names the batch and file of the copy it repeats.
    A record that arrived longer than ``remember`` ago counts as new again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(*RAW_TRIP_NAMES, "source_file").agg(F.count("*").alias("copies")).select(
            *RAW_TRIP_NAMES, F.struct("source_file", "copies").alias("file"))
        if batch_id:
            new = new.unionByName(_earlier(batch, out_dir, batch_id, remember), allowMissingColumns=True)
        else:
            new = new.withColumn("kept", F.lit(None).cast("struct<kept_batch:bigint,kept_file:string>"))
        records = (new.groupBy(*RAW_TRIP_NAMES).agg(F.array_sort(F.collect_list("file")).alias("files"), F.max("kept").alias("kept"))
                   .select("*", F.posexplode("files").alias("place", "file")))
        is_first = F.col("kept").isNull() & (F.col("place") == 0) & (F.col("copy") == 0)
        kept = F.coalesce("kept", F.struct(F.lit(batch_id).cast("long").alias("kept_batch"),
                                           F.col("files")[0].source_file.alias("kept_file")))
        last = F.least(F.col("block") + COPIES_PER_BLOCK, F.col("file.copies")) - 1
        (records.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("file.copies") - 1,
                                                          F.lit(COPIES_PER_BLOCK).cast("long"))))
         .withColumn("copy", F.explode(F.sequence("block", last)))
         .select(*RAW_TRIP_NAMES, "file.source_file", kept.kept_batch.alias("kept_batch"), kept.kept_file.alias("kept_file"),
                 F.current_timestamp().alias("arrived_at"), F.when(is_first, KEPT).otherwise(REPEATED).alias("part"),
                 pickup_month().alias("pickup_month"))
         .hint("rebalance", "part", "pickup_month")
         .write.mode("overwrite").partitionBy("part", "pickup_month").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}"))

    rows = stream.select(*RAW_TRIP_NAMES, "source_file")
    return run_stream(rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write), available_now)


def pickup_month() -> Column:
    """The pickup month as a number like 202303; NULL without a pickup time."""
    return F.year("tpep_pickup_datetime") * 100 + F.month("tpep_pickup_datetime")


def _earlier(batch: DataFrame, out_dir: str, batch_id: int, remember: dt.timedelta | None) -> DataFrame:
    """Records kept by earlier batches, of the pickup months in ``batch``."""
    months = [r[0] for r in batch.select(pickup_month()).distinct().collect()]
    same_months = F.col("pickup_month").isin([m for m in months if m is not None])
    if None in months:
        same_months = F.coalesce(same_months, F.lit(True))
    seen = stored_trips(batch.sparkSession, out_dir, KEPT).where(same_months & (F.col(BATCH_COLUMN) < batch_id))
    if remember is not None:
        seen = seen.where(F.col("arrived_at") >= F.current_timestamp() - F.lit(remember))
    return seen.select(*RAW_TRIP_NAMES, F.struct("kept_batch", "kept_file").alias("kept"))


def stored_trips(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """The trips kept so far, or the repeats set aside."""
    return spark.read.schema(SCHEMA).parquet(out_dir).where(F.col("part") == part)


def repeated_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per record that came more than once: its copies, and the files they came in.

    Only the repeats are read, since each names the file of the copy kept. A
    record that was forgotten and kept again has a row for each copy kept.
    """
    record = [*RAW_TRIP_NAMES, "kept_batch", "kept_file"]
    files = stored_trips(spark, out_dir, REPEATED).groupBy(*record, "source_file").agg(F.count("*").alias("copies"))
    return (files.groupBy(*record)
            .agg((F.sum("copies") + 1).alias("copies"),
                 (F.count_if(~F.col("source_file").eqNullSafe(F.col("kept_file"))) + 1).alias("files"))
            .select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                    "total_amount", "copies", "files"))


STREAM_REPEATED_TRIPS_SQL = (
    f"WITH trips AS ({SCAN_TRIPS_SQL}) SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, "
    "DOLocationID, total_amount, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files "
    f"FROM trips GROUP BY {', '.join(RAW_TRIP_NAMES)} HAVING count(*) > 1")
