"""Conform clean trips into the typed fact table and its dimensions.

Surrogate ids are assigned without a global sort or a single-task window:
each input partition is counted, the per-partition counts (one row per
partition) become running offsets, and every row gets offset + its position
in its partition. The numbering depends only on the scan's split of the
files, which is deterministic, so a recomputed task reproduces its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstack.functions.codes import PAYMENT_TYPES, RATE_CODES, VENDORS
from tripstack.functions.numeric import to_decimal_checked
from tripstack.functions.ratios import clip
from tripstack.operators.joins import small_side
from tripstack.schemas import FACT_COLUMNS, FACT_NAMES

# Renames from the clean layout to the fact layout; other names are kept.
FACT_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "RatecodeID": "ratecode_id",
    "payment_type": "payment_type_id",
    "dayofweek": "day_of_week",
}

# Clip ranges of the ratio columns, matching their decimal types.
TIP_PCT_RANGE = (0.0, 99999.99)
PRICE_PER_MILE_RANGE = (0.0, 99999999.9999)

# Key rules of the load, checked in this order: rule name and condition text.
KEY_RULES = [
    ("pickup_zone", "PULocationID BETWEEN 1 AND 265"),
    ("dropoff_zone", "DOLocationID BETWEEN 1 AND 265"),
    ("ratecode", "RatecodeID BETWEEN 1 AND 6"),
    ("payment", "payment_type BETWEEN 1 AND 6"),
    ("vendor", "VendorID IN (1, 2)"),
]


def valid_keys_condition():
    """Conjunction of the key rules; NULL keys make it NULL, which a filter drops."""
    cond = None
    for _, text in KEY_RULES:
        cond = F.expr(text) if cond is None else cond & F.expr(text)
    return cond


def first_failed_rule():
    """Name of the first key rule a row fails, NULL if it passes all."""
    expr = F.lit(None).cast("string")
    for name, text in reversed(KEY_RULES):
        expr = F.when(~F.coalesce(F.expr(text), F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def conform_fact(clean: DataFrame) -> DataFrame:
    """Clean trips with valid codes, renamed and typed as fact columns (no trip_id).

    Integer codes are truncated; ratios are clipped (NULL stays NULL); every
    decimal holds the value rounded half away from zero, and a value that
    does not fit its type fails the job.
    """
    kept = clean.where(valid_keys_condition())
    renamed = {FACT_RENAMES.get(c, c): F.col(c) for c in kept.columns}
    renamed["tip_pct"] = clip("tip_pct", *TIP_PCT_RANGE)
    renamed["price_per_mile"] = clip("price_per_mile", *PRICE_PER_MILE_RANGE)
    cols = []
    for name, dtype in FACT_COLUMNS:
        if name == "trip_id":
            continue
        src = renamed[name]
        if isinstance(dtype, T.DecimalType):
            cols.append(to_decimal_checked(src, dtype.precision, dtype.scale, name).alias(name))
        elif isinstance(dtype, T.ShortType):
            cols.append(src.cast("double").cast("short").alias(name))
        else:
            cols.append(src.cast(dtype).alias(name))
    return kept.select(*cols)


def assign_trip_ids(df: DataFrame, start: int | F.Column = 0, id_col: str = "trip_id") -> DataFrame:
    """Add ids start+1 .. start+N, each used once, without a global sort.

    The offsets table has one row per partition of ``df``; it is bounded by
    the partition count, not the row count, and is broadcast.
    """
    tagged = (df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = (tagged.join(F.broadcast(offsets), "_pid")
           .withColumn(id_col, (start_col + F.col("_off") + pos + 1).cast("long")))
    return out.drop("_pid", "_mid", "_off")


def build_fact(clean: DataFrame, with_ids: bool = True, start_id: int = 0) -> DataFrame:
    """The fact rows of a load, in the fact column order."""
    fact = conform_fact(clean)
    if with_ids:
        fact = assign_trip_ids(fact, start_id)
        return fact.select(*FACT_NAMES)
    return fact


def dimension_tables(spark: SparkSession, zones: DataFrame) -> dict[str, DataFrame]:
    """dim_zone from the zone lookup, and the three literal code tables."""
    def small(rows, key, label):
        schema = T.StructType([T.StructField(key, T.ShortType()),
                               T.StructField(label, T.StringType())])
        return spark.createDataFrame(rows, schema)
    return {
        "dim_zone": zones.select("zone_id", "borough", "zone", "service_zone"),
        "dim_vendor": small(VENDORS, "vendor_id", "vendor_name"),
        "dim_payment": small(PAYMENT_TYPES, "payment_type_id", "payment_desc"),
        "dim_ratecode": small(RATE_CODES, "ratecode_id", "ratecode_desc"),
    }


def key_rejects(clean: DataFrame) -> DataFrame:
    """Clean rows the load rejects, tagged with the first rule they fail."""
    return clean.withColumn("rule", first_failed_rule()).where(F.col("rule").isNotNull())


def key_reject_counts(rejects: DataFrame) -> DataFrame:
    """rows and exact fare total per failed rule."""
    fare_cents = F.sum(F.col("fare_amount").cast("decimal(18,2)"))
    return (rejects.groupBy("rule")
            .agg(F.count(F.lit(1)).alias("rows"), fare_cents.alias("_fare"))
            .select("rule", "rows", F.coalesce(F.col("_fare"), F.lit(0)).cast("decimal(18,2)").alias("fare_total")))


def integrity_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Violations of the five primary keys and five foreign keys.

    A primary key counts NULL keys plus every row beyond the first of a
    repeated key. A foreign key counts fact rows whose non-NULL value is
    absent from its dimension. All five foreign keys are checked in one pass
    over the fact: each dimension's key set is small and broadcast, and one
    aggregate counts the misses.
    """
    def pk(df: DataFrame, key: str, name: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))
                             .otherwise(F.col("n") - 1)), F.lit(0)).cast("long").alias("violations")
        ).select(F.lit(name).alias("constraint_name"), "violations")

    foreign = [("vendor_id", "dim_vendor", "vendor_id", "fk_vendor"),
               ("payment_type_id", "dim_payment", "payment_type_id", "fk_payment"),
               ("ratecode_id", "dim_ratecode", "ratecode_id", "fk_ratecode"),
               ("pu_location_id", "dim_zone", "zone_id", "fk_pu_zone"),
               ("do_location_id", "dim_zone", "zone_id", "fk_do_zone")]
    checked = fact.select(*[c for c, _, _, _ in foreign])
    for i, (col, dim, key, _) in enumerate(foreign):
        keys = (dims[dim].select(F.col(key).alias(f"_k{i}")).where(F.col(f"_k{i}").isNotNull())
                .distinct().withColumn(f"_hit{i}", F.lit(True)))
        checked = checked.join(small_side(keys), F.col(col) == F.col(f"_k{i}"), "left")
    misses = checked.agg(*[
        F.count_if(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull()).alias(name)
        for i, (col, _, _, name) in enumerate(foreign)])
    fk_rows = misses.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.col(name).cast("long").alias("violations"))
        for _, _, _, name in foreign])).alias("s")).select("s.*")

    parts = [
        pk(fact, "trip_id", "pk_fact_trip_id"),
        pk(dims["dim_zone"], "zone_id", "pk_dim_zone"),
        pk(dims["dim_vendor"], "vendor_id", "pk_dim_vendor"),
        pk(dims["dim_payment"], "payment_type_id", "pk_dim_payment"),
        pk(dims["dim_ratecode"], "ratecode_id", "pk_dim_ratecode"),
        fk_rows,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fact_sql() -> str:
    from tripstack.functions.sql_text import dec2
    from tripstack.operators.clean import CLEAN_TRIPS_SQL
    keys = " AND ".join(text for _, text in KEY_RULES)
    t = "CAST(trunc({}) AS SMALLINT)"
    items = [
        "tpep_pickup_datetime AS pickup_datetime", "tpep_dropoff_datetime AS dropoff_datetime",
        f"{t.format('VendorID')} AS vendor_id", f"{t.format('passenger_count')} AS passenger_count",
        f"{t.format('PULocationID')} AS pu_location_id", f"{t.format('DOLocationID')} AS do_location_id",
        f"{t.format('RatecodeID')} AS ratecode_id", f"{t.format('payment_type')} AS payment_type_id",
        f"{t.format('hour')} AS hour", f"{t.format('dayofweek')} AS day_of_week",
        f"{t.format('month')} AS month", f"{t.format('year')} AS year",
    ]
    for name, dtype in FACT_COLUMNS:
        if isinstance(dtype, T.DecimalType):
            src = name
            if name == "tip_pct":
                src = "(CASE WHEN tip_pct < 0 THEN 0.0::DOUBLE WHEN tip_pct > 99999.99 THEN 99999.99::DOUBLE ELSE tip_pct END)"
            elif name == "price_per_mile":
                src = ("(CASE WHEN price_per_mile < 0 THEN 0.0::DOUBLE WHEN price_per_mile > 99999999.9999 "
                       "THEN 99999999.9999::DOUBLE ELSE price_per_mile END)")
            items.append(f"{dec2(src, dtype.precision, dtype.scale)} AS {name}")
    return f"SELECT {', '.join(items)} FROM ({CLEAN_TRIPS_SQL}) c WHERE {keys}"


# DuckDB statement of the fact rows (without the surrogate id).
FACT_TRIPS_SQL = _fact_sql()


def _key_rejects_sql() -> str:
    from tripstack.functions.sql_text import cents_to_dec
    from tripstack.operators.clean import CLEAN_TRIPS_SQL
    rule = "CASE " + " ".join(f"WHEN NOT coalesce({text}, false) THEN '{name}'" for name, text in KEY_RULES) + " END"
    return (f"SELECT rule, CAST(count(*) AS BIGINT) AS rows, "
            f"{cents_to_dec('sum(CAST(CAST(fare_amount AS DECIMAL(18,2)) * 100 AS BIGINT))')} AS fare_total "
            f"FROM (SELECT *, {rule} AS rule FROM ({CLEAN_TRIPS_SQL}) c) WHERE rule IS NOT NULL GROUP BY rule")


# DuckDB statement of the rejected-row counts.
FACT_KEY_REJECTS_SQL = _key_rejects_sql()
