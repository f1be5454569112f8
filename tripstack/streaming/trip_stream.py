"""Monthly trip files as a file stream.

Files of each layout are matched by a file-name glob in the landing folder
and read as a Parquet file stream with that layout's schema; each stream is
conformed to the canonical trip columns and the streams are unioned. A
file is delivered in exactly one micro-batch and never again once that
batch is committed to the checkpoint.

Sinks are exactly-once: the raw table uses Spark's file sink (its commit
log lists the files of committed batches), and the aggregate sinks write
each micro-batch to a folder named by its batch id, replacing it if the
batch is replayed after a failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions.numeric import cents, cents_to_decimal, np_round
from tripstack.operators.clean import DEFAULT_RULE, clean_trips
from tripstack.operators.warehouse import build_fact, key_rejects, valid_keys_condition
from tripstack.schemas import RAW_TRIP_NAMES
from tripstack.sources.trips import conform_trip_columns

BATCH_COLUMN = "batch_id"

# Each micro-batch numbers its fact rows within 2^40 ids of its own.
FACT_ID_BITS = 40


@dataclass(frozen=True)
class Layout:
    """A layout of monthly files: a file-name glob, a sample of its files for
    the schema, and optionally its own watched folder."""
    glob: str
    schema_path: str
    folder: str | None = None


def trip_stream(spark: SparkSession, landing_dir: str | None, layouts: list[Layout],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Conformed streaming DataFrame of all layouts, with ``period`` and the
    layout's trip column count (``layout_columns``).

    Each layout watches its own folder if it names one, else ``landing_dir``.
    """
    streams = []
    for layout in layouts:
        schema = spark.read.parquet(layout.schema_path).schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", layout.glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.parquet(layout.folder or landing_dir)
        n_cols = len([c for c in schema.fieldNames() if c.lower() in {n.lower() for n in RAW_TRIP_NAMES}])
        conformed = conform_trip_columns(raw, F.col("_metadata.file_name"))
        streams.append(conformed.withColumn("layout_columns", F.lit(n_cols)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    period = F.format_string("%04d-%02d", "source_year", "source_month")
    return out.withColumn("period", period)


def run_stream(writer, trigger_once: bool = True):
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def ingest_raw(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append every streamed trip row, once, to a Parquet table partitioned by period."""
    rows = stream.select(*RAW_TRIP_NAMES, "source_file", "period")
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("period")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    return run_stream(writer, available_now)


def _batch_writer(out_dir: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")
    return write


def revenue_by_pickup_month(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Running clean-trip counts and fare revenue per pickup month.

    A stateful streaming aggregation in update mode: the state store keeps
    one running total per month, each micro-batch emits the months it
    changed (late rows update months emitted earlier), and the sink keeps
    the emitted rows by batch id. ``read_latest`` gives the current totals.
    """
    clean = stream.where(DEFAULT_RULE.condition())
    agg = (clean.groupBy(F.year("tpep_pickup_datetime").alias("year"),
                         F.month("tpep_pickup_datetime").alias("month"))
           .agg(F.count(F.lit(1)).alias("trips"),
                F.sum(cents(F.col("fare_amount").cast("decimal(18,2)"))).alias("revenue_cents")))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(out_dir, lambda b: b)))
    return run_stream(writer, available_now)


def read_latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row emitted by the latest batch."""
    rows = spark.read.parquet(out_dir)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def stream_revenue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_latest(spark, out_dir, ["year", "month"])
    return latest.select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("trips").cast("long"),
                         cents_to_decimal(F.col("revenue_cents")).alias("revenue")).orderBy("year", "month")


def hourly_pickups(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                   year_from: int = 2022, year_to: int = 2024):
    """Hourly pickup counts per zone with event-time windows.

    Each micro-batch counts its own rows per (one-hour window, zone) and
    writes those partial counts; ``hourly_pickups_result`` adds them up.
    Partial counts need no state store and no watermark, so a file that
    arrives arbitrarily late still counts, and state never grows.
    """
    rows = stream.where(F.col("tpep_pickup_datetime").isNotNull()
                        & F.year("tpep_pickup_datetime").between(year_from, year_to)
                        & F.col("PULocationID").isNotNull())

    def partials(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w"), "PULocationID")
                .agg(F.count(F.lit(1)).alias("trips"))
                .select(F.col("w.start").alias("window_start"), "PULocationID", "trips"))
    writer = (rows.select("tpep_pickup_datetime", "PULocationID").writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(_batch_writer(out_dir, partials)))
    return run_stream(writer, available_now)


def hourly_pickups_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(out_dir).groupBy("window_start", "PULocationID")
            .agg(F.sum("trips").cast("long").alias("trips")).orderBy("window_start", "PULocationID"))


def load_warehouse(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep typed fact rows, rejected rows and counts per monthly file up to date with the stream.

    Every micro-batch writes its own part of ``fact_trips``, ``quarantine``
    and ``audit`` and replaces it if it is replayed, so a stop at any point
    neither loses nor repeats a trip. Ids start anew in a range of their own
    for each batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean = clean_trips(batch)
        valid = F.coalesce(valid_keys_condition(), F.lit(False))
        fact = build_fact(clean, start_id=batch_id << FACT_ID_BITS)
        files = batch.groupBy("source_file").agg(F.count("*").alias("rows"))
        kept = clean.groupBy("source_file").agg(
            F.count("*").alias("clean_rows"), F.count_if(valid).alias("loaded_rows"),
            F.sum(F.when(valid, F.col("fare_amount").cast("decimal(10,2)"))).alias("loaded_fare"))
        for name, part in (("fact_trips", fact), ("quarantine", key_rejects(clean)),
                           ("audit", files.join(kept, "source_file", "left"))):
            part.write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()

    rows = stream.drop("period", "layout_columns")
    return run_stream(rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write), available_now)


def warehouse_load_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per monthly file: its rows, and how many were unclean, rejected and loaded."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    sums = spark.read.parquet(f"{out_dir}/audit").groupBy("source_file").agg(
        F.sum("rows").alias("rows"), total("clean_rows").alias("clean"), total("loaded_rows").alias("loaded_rows"),
        total("loaded_fare").cast("decimal(18,2)").alias("loaded_fare"))
    return sums.select("source_file", "rows", (F.col("rows") - F.col("clean")).alias("unclean_rows"),
                       (F.col("clean") - F.col("loaded_rows")).alias("rejected_rows"), "loaded_rows", "loaded_fare")


def file_validation(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Row count, column count and missing total amounts of each file as it lands.

    Each micro-batch writes counts per source_file, which
    ``file_validation_result`` adds up: a monthly file may be stored in parts
    that arrive in different batches. The checkpoint keeps a part from being
    counted twice across restarts.
    """
    def validate(batch: DataFrame) -> DataFrame:
        return batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.max("layout_columns").cast("int").alias("columns"),
            F.count_if(F.col("total_amount").isNull()).alias("missing"))
    writer = (stream.select("source_file", "total_amount", "layout_columns").writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(_batch_writer(out_dir, validate)))
    return run_stream(writer, available_now)


def file_validation_result(spark: SparkSession, out_dir: str) -> DataFrame:
    missing = np_round(F.sum("missing") / F.sum("rows") * F.lit(100.0), 2)
    return (spark.read.parquet(out_dir).groupBy("source_file")
            .agg(F.sum("rows").alias("rows"), F.max("columns").alias("columns"), missing.alias("total_amount_null_pct"))
            .orderBy("source_file"))


def _stream_sql() -> dict[str, str]:
    from tripstack.functions.sql_text import cents_to_dec
    from tripstack.operators.clean import clean_condition_sql
    from tripstack.sources.trips import SCAN_TRIPS_SQL
    trips = f"WITH trips AS ({SCAN_TRIPS_SQL}) "
    raw = ", ".join(RAW_TRIP_NAMES)
    return {
        "trip_file_stream_ingest": trips + (
            f"SELECT {raw}, source_file, printf('%04d-%02d', source_year, source_month) AS period FROM trips"),
        "stream_revenue_by_pickup_month": trips + (
            "SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, "
            "CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS trips, "
            f"{cents_to_dec('sum(CAST(CAST(fare_amount AS DECIMAL(18,2)) * 100 AS BIGINT))')} AS revenue "
            f"FROM trips WHERE {clean_condition_sql()} GROUP BY 1, 2 ORDER BY 1, 2"),
        "stream_hourly_pickups": trips + (
            "SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID, "
            "CAST(count(*) AS BIGINT) AS trips FROM trips WHERE tpep_pickup_datetime IS NOT NULL "
            "AND year(tpep_pickup_datetime) BETWEEN 2022 AND 2024 AND PULocationID IS NOT NULL "
            "GROUP BY 1, 2 ORDER BY 1, 2"),
        "stream_file_validation": trips + (
            "SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(19 AS INTEGER) AS columns, "
            "round_even(CAST(count(*) FILTER (WHERE total_amount IS NULL) AS DOUBLE) / count(*) "
            "* CAST(100.0 AS DOUBLE) * CAST(100.0 AS DOUBLE), 0) / CAST(100.0 AS DOUBLE) AS total_amount_null_pct "
            "FROM trips GROUP BY source_file ORDER BY source_file"),
    }


_SQL = _stream_sql()
TRIP_FILE_STREAM_INGEST_SQL = _SQL["trip_file_stream_ingest"]
STREAM_REVENUE_BY_PICKUP_MONTH_SQL = _SQL["stream_revenue_by_pickup_month"]
STREAM_HOURLY_PICKUPS_SQL = _SQL["stream_hourly_pickups"]
STREAM_FILE_VALIDATION_SQL = _SQL["stream_file_validation"]
