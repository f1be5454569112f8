"""Keeping the stored fact and the stored dashboard view up to date.

The view is stored by pickup month, and its rows name the load of the fact
that they were made from. The load log tells what each month held at each
load. So a refresh finds the months whose content has changed since, makes
only these anew, and catches up after a stop at any point. Files of other
months are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.operators.ingest import LOADED_STATUSES
from tripstack.operators.warehouse_reports import dashboard_view
from tripstack.plans import inputs
from tripstack.plans.warehouse_load import (FACT_TABLE, LOAD_LOG, LOG_SCHEMA, load_star_schema, read_star_schema,
                                            upsert_fact_months)
from tripstack.schemas import struct_of
from tripstack.session import run_dir
from tripstack.sources import files

VIEW = "dashboard_view"
VIEW_COLUMNS = [
    *[(name, T.ShortType()) for name in ("year", "month", "day_of_week", "hour", "pu_location_id", "payment_type_id")],
    *[(name, T.StringType()) for name in ("borough", "zone", "payment_desc")], ("trips", T.LongType()),
    *[(name, T.DecimalType(18, 2)) for name in ("fare_total", "tip_total", "tip_pct_total", "duration_total")]]
BEFORE_SCHEMA = "year smallint, month smallint, trips_before long, revenue_before decimal(18,2)"


def _stored_view(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """All stored rows with the load they were made from; none before the first refresh."""
    schema = struct_of([*VIEW_COLUMNS, ("load_id", T.IntegerType())])
    path = f"{warehouse_dir}/{VIEW}"
    return spark.read.schema(schema).parquet(path) if files.list_names(spark, path) else spark.createDataFrame([], schema)


def read_dashboard_view(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The stored view, for the months that the fact holds now."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{warehouse_dir}/{LOAD_LOG}")
    current = log.join(log.agg(F.max("load_id").alias("load_id")), "load_id", "left_semi")
    return _stored_view(spark, warehouse_dir).join(current, ["year", "month"], "left_semi").select([c for c, _ in VIEW_COLUMNS])


def _month_totals(view: DataFrame, when: str) -> DataFrame:
    return view.groupBy("year", "month").agg(
        F.sum("trips").alias(f"trips_{when}"), F.sum("fare_total").cast("decimal(18,2)").alias(f"revenue_{when}"))


def refresh_view(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Make the view's changed months anew; return each one's trips and revenue before and after.

    A month that wasn't stored had 0 trips before. Without changes nothing is
    written and the result is empty.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{warehouse_dir}/{LOAD_LOG}")
    content = log.groupBy("load_id", "year", "month").agg(
        F.sum(F.xxhash64("source_file", "rows", "checksum").cast("decimal(38,0)")).alias("content"))
    last = log.agg(F.max("load_id")).first()[0]
    stored = _stored_view(spark, warehouse_dir)
    made = (stored.groupBy("year", "month").agg(F.max("load_id").alias("load_id"))
            .join(content, ["load_id", "year", "month"]).select("year", "month", F.col("content").alias("made_from")))
    changed = (content.where(F.col("load_id") == last).join(made, ["year", "month"], "left")
               .where(~F.col("content").eqNullSafe(F.col("made_from"))).join(_month_totals(stored, "before"), ["year", "month"], "left"))
    before = [tuple(r) for r in changed.select(
        "year", "month", F.coalesce("trips_before", F.lit(0)), F.coalesce("revenue_before", F.lit(0).cast("decimal(18,2)"))).collect()]
    months = [100 * year + month for year, month, *_ in before]
    if months:
        tables = read_star_schema(spark, warehouse_dir)
        fact = tables[FACT_TABLE].where((F.col("year").cast("int") * 100 + F.col("month")).isin(months))
        (dashboard_view(fact, tables["dim_zone"], tables["dim_payment"]).withColumn("load_id", F.lit(last))
         .hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(f"{warehouse_dir}/{VIEW}"))
    after = _month_totals(_stored_view(spark, warehouse_dir), "after")
    return (spark.createDataFrame(before, BEFORE_SCHEMA).join(after, ["year", "month"])
            .select("year", "month", "trips_before", "trips_after", "revenue_before", "revenue_after"))


def dashboard_view_refresh(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Bring a warehouse's fact and dashboard view up to date with the trip files; report the months that changed.

    Without a warehouse folder, a new one is first loaded from the files that
    the ingest history lists as loaded.
    """
    clean = inputs.clean(spark, tables_dir)
    if warehouse_dir is None:
        warehouse_dir = run_dir(spark, "warehouse")
        loaded = inputs.table(spark, tables_dir, "ingest_history").where(F.col("status").isin(*LOADED_STATUSES)).select(
            F.concat(F.lit("taxi_trips_"), "period", F.lit(".parquet")).alias("source_file"))
        load_star_schema(spark, clean.join(loaded, "source_file", "left_semi"), inputs.zones(spark, tables_dir), warehouse_dir)
        refresh_view(spark, warehouse_dir)
    upsert_fact_months(spark, clean, warehouse_dir)
    return refresh_view(spark, warehouse_dir)
