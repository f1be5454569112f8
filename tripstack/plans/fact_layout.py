"""The fact table laid out for lookups by time, zone, payment type and hour.

A fact sorted by time serves filters on time only. Here, each month's trips
are ordered along a space-filling curve over all keys: the keys' ranks are
cut into bits, and the bits are interleaved, so trips that are close in every
key lie in the same file. An index beside the fact lists which values each
file holds, and a lookup opens only the files that hold its value. Parquet's
own minima and maxima can't do that for zones: a file's zones are few but
far apart. The index has at most a few hundred rows per file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.plans import inputs
from tripstack.plans.warehouse_load import FACT_TABLE, load_star_schema, read_star_schema
from tripstack.schemas import FACT_NAMES, FACT_SCHEMA
from tripstack.session import run_dir

#: What a lookup by each key compares.
FILTER_KEYS = {
    "pickup_datetime": "to_date(pickup_datetime)", "pu_location_id": "pu_location_id", "do_location_id": "do_location_id",
    "payment_type_id": "payment_type_id", "year_month": "format_string('%04d-%02d', year, month)", "hour": "hour",
}
#: Values that are texts or dates, as numbers, and the same text again from such a ``number``.
NUMBERS = {"pickup_datetime": "unix_date(to_date(pickup_datetime))", "year_month": "year * 100 + month"}
TEXTS = {"pickup_datetime": "string(date_from_unix_date(int(number)))", "year_month": "format_string('%04d-%02d', number div 100, number % 100)"}
#: Keys along the curve, the most selective first. Folders divide the months already.
CURVE = ("pu_location_id", "do_location_id", "dayofmonth(pickup_datetime)", "hour", "payment_type_id")
RANK_BITS = 4
FILE_ROWS = 1_000_000
#: Files that a month has at least, so that small warehouses can leave out some, too.
MONTH_FILES = 8


def interleaved(ranks: Sequence[Column], bits: int = RANK_BITS) -> Column:
    """The ranks' bits in turn, the highest first."""
    taken = [F.shiftright(rank, bit).bitwiseAND(F.lit(1)) for bit in reversed(range(bits)) for rank in ranks]
    return reduce(lambda code, bit: code * 2 + bit, taken)


def curve_position(fact: DataFrame) -> Column:
    """A trip's place on the curve. Keys are ranked among the fact's quantiles, so frequent values don't share a rank."""
    steps = [i / 2 ** RANK_BITS for i in range(1, 2 ** RANK_BITS)]
    bounds = fact.agg(*(F.percentile_approx(F.expr(key), steps, 1000) for key in CURVE)).first()
    rank = lambda key, limits: reduce(Column.__add__, ((F.expr(key) > limit).cast("int") for limit in limits), F.lit(0))
    return interleaved([rank(key, limits or []) for key, limits in zip(CURVE, bounds)])


def write_clustered(fact: DataFrame, out_dir: str) -> None:
    """Write a stored fact along the curve, and the index of values per file."""
    spark = fact.sparkSession
    rows, months = fact.agg(F.count("*"), F.count_distinct("year", "month")).first()
    files = max(1, -(-rows // FILE_ROWS), MONTH_FILES * months)
    (fact.withColumn("place", curve_position(fact)).repartitionByRange(files, "year", "month", "place")
     .sortWithinPartitions("year", "month", "place").drop("place")
     .write.mode("overwrite").partitionBy("year", "month").parquet(f"{out_dir}/{FACT_TABLE}"))
    stored = spark.read.schema(FACT_SCHEMA).parquet(f"{out_dir}/{FACT_TABLE}")
    write_index(stored, f"{out_dir}/index")


def write_index(stored: DataFrame, path: str) -> None:
    """Write how many rows of each value of each key a file has. Values are counted as numbers; only the counts get texts."""
    values = F.array(*(F.struct(F.lit(name).alias("filter_key"), F.expr(NUMBERS.get(name, name)).cast("long").alias("number")) for name in FILTER_KEYS))
    counts = (stored.select(F.col("_metadata.file_path").alias("file"), F.inline(values)).groupBy("file", "filter_key", "number")
              .agg(F.count("*").alias("rows")))
    text = reduce(lambda others, name: F.when(F.col("filter_key") == name, F.expr(TEXTS[name])).otherwise(others), TEXTS, F.col("number").cast("string"))
    counts.select("file", "filter_key", text.alias("value"), "rows").write.mode("overwrite").parquet(path)


def _index(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("file string, filter_key string, value string, rows long").parquet(f"{out_dir}/index")


def find_trips(spark: SparkSession, out_dir: str, filter_key: str, value: object) -> DataFrame:
    """Fact rows with one value of a key (a date for pickup_datetime, 'yyyy-MM' for year_month)."""
    found = _index(spark, out_dir).where((F.col("filter_key") == filter_key) & (F.col("value") == str(value)))
    files = [r.file for r in found.select("file").collect()]
    reader = spark.read.schema(FACT_SCHEMA).option("basePath", f"{out_dir}/{FACT_TABLE}")
    fact = reader.parquet(*files) if files else spark.createDataFrame([], FACT_SCHEMA)
    return fact.where(F.expr(FILTER_KEYS[filter_key]).cast("string") == str(value)).select(*FACT_NAMES)


def lookup_costs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per key: its ``lookups`` (one per value), the rows they find, and the mean shares of files and rows they open."""
    index = _index(spark, out_dir)
    files = index.where("filter_key = 'hour'").groupBy("file").agg(F.sum("rows").alias("file_rows"))
    total = files.agg(F.count("*").alias("files"), F.sum("file_rows").alias("all_rows"))
    each = index.join(files, "file").groupBy("filter_key", "value").agg(
        F.count("*").alias("opened"), F.sum("file_rows").alias("opened_rows"), F.sum("rows").alias("found"))
    costs = each.crossJoin(F.broadcast(total)).groupBy("filter_key").agg(
        F.count("*").alias("lookups"), F.sum("found").alias("found_rows"),
        F.avg(F.col("opened") / F.col("files") * 100).alias("files_opened_pct"),
        F.avg(F.col("opened_rows") / F.col("all_rows") * 100).alias("rows_opened_pct"))
    keys = spark.createDataFrame([(name,) for name in FILTER_KEYS], "filter_key string")
    return keys.join(costs, "filter_key", "left").fillna(0, ["lookups", "found_rows"])


def fact_layout(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the warehouse's fact for lookups by six keys, and measure how much of it each key's lookups open."""
    if warehouse_dir is None:
        warehouse_dir = run_dir(spark, "warehouse")
        load_star_schema(spark, inputs.clean(spark, tables_dir), inputs.zones(spark, tables_dir), warehouse_dir)
    out_dir = out_dir or run_dir(spark, "fact_layout")
    write_clustered(read_star_schema(spark, warehouse_dir)[FACT_TABLE], out_dir)
    return lookup_costs(spark, out_dir)
