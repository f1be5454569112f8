"""Tables behind the exploration figures: histograms, medians, heatmap,
revenue trend, top zones and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.functions.numeric import cents, cents_to_decimal
from tripstack.operators.joins import small_side
from tripstack.operators.quantiles import exact_quantiles

# Display ranges of the histogram figures: column, low clip, high clip.
HISTOGRAM_RANGES = [("fare_amount", -50.0, 200.0), ("tip_amount", -5.0, 50.0),
                    ("trip_distance", -5.0, 100.0)]
HISTOGRAM_BINS = 80

# Columns of the correlation figure, in order.
CORRELATION_COLUMNS = ["fare_amount", "tip_amount", "trip_distance", "passenger_count", "extra",
                       "mta_tax", "tolls_amount", "total_amount", "congestion_surcharge"]


def clipped_histograms(trips: DataFrame, ranges=HISTOGRAM_RANGES, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of clipped values over the observed range.

    Bin i covers [lo + i*w, lo + (i+1)*w) and the last bin also holds hi;
    a constant column is widened by 0.5 each way. The per-column range is a
    three-row aggregate broadcast back to the rows; counts are a partial
    aggregate; every bin appears, empty ones with 0.
    """
    clipped = []
    for name, lo, hi in ranges:
        c = F.col(name)
        clipped.append(F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c).alias(name))
    names = [name for name, _, _ in ranges]
    stack = (trips.select(*clipped).unpivot([], names, "column_name", "v")
             .where(F.col("v").isNotNull()))
    rng = stack.groupBy("column_name").agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"))
    rng = rng.select(
        "column_name",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    def edge(i):
        return F.col("lo") + i * F.col("w")
    raw = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    b = F.when(F.col("v") < edge(b), b - 1).otherwise(b)
    b = F.when((b < bins - 1) & (F.col("v") >= edge(b + 1)), b + 1).otherwise(b)
    counts = (stack.join(F.broadcast(rng), "column_name")
              .select("column_name", b.alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("trips")))
    skeleton = rng.select("column_name", "lo", "hi", "w",
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = skeleton.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name", "bin", edge(F.col("bin")).alias("bin_start"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_end"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"))


def column_medians(trips: DataFrame, columns=("fare_amount", "tip_amount", "trip_distance")) -> DataFrame:
    """Exact medians (mean of the two middle values for even counts).

    A column without values has a NULL median.
    """
    long = trips.select(*columns).unpivot([], list(columns), "column_name", "v")
    names = trips.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(c) for c in columns])).alias("place", "column_name"))
    found = names.join(exact_quantiles(long, ["column_name"], "v", [0.5]), "column_name", "left")
    return found.orderBy("place").select("column_name", F.col("quantiles")[0].alias("median"))


def weekday_hour_heatmap(derived: DataFrame) -> DataFrame:
    """Trips by weekday (rows, Monday 0) and pickup hour (columns h0-h23)."""
    pivot = (derived.where(F.col("tpep_pickup_datetime").isNotNull())
             .groupBy("dayofweek").pivot("hour", list(range(24))).count())
    return pivot.select("dayofweek", *[F.col(str(h)).cast("long").alias(f"h{h}") for h in range(24)]
                        ).orderBy("dayofweek")


def monthly_revenue_trend(derived: DataFrame, year_from: int = 2022, year_to: int = 2024,
                          fare_min: float = 0.0, fare_max: float = 500.0) -> DataFrame:
    rows = derived.where(F.col("year").between(year_from, year_to)
                         & F.col("fare_amount").between(fare_min, fare_max))
    agg = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(cents(F.col("fare_amount").cast("decimal(18,2)"))).alias("_s"))
    revenue = cents_to_decimal(F.col("_s"))
    return agg.select("year", "month", F.format_string("%04d-%02d", "year", "month").alias("month_year"),
                      "trips", revenue.alias("revenue"),
                      (revenue.cast("double") / 1_000_000.0).alias("revenue_millions")
                      ).orderBy("year", "month")


def top_zones_by_fare(trips: DataFrame, zones: DataFrame, top: int = 20,
                      fare_min: float = 0.0, fare_max: float = 500.0) -> DataFrame:
    """Fare revenue per pickup id (ids sharing a name stay apart), named ids only."""
    per_id = (trips.where(F.col("fare_amount").between(fare_min, fare_max))
              .groupBy("PULocationID")
              .agg(F.sum(cents(F.col("fare_amount").cast("decimal(18,2)"))).alias("_s")))
    named = per_id.join(small_side(zones.where(F.col("zone").isNotNull())),
                        F.col("PULocationID") == F.col("zone_id"), "inner")
    return (named.select("PULocationID", "zone", "borough", cents_to_decimal(F.col("_s")).alias("revenue"))
            .orderBy(F.desc("revenue"), "PULocationID").limit(top))


def correlation_matrix(trips: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for each pair below the diagonal, on complete rows.

    One aggregate of sample covariances and deviations; a constant column or
    fewer than two rows gives NULL instead of an error.
    """
    rows = trips.select(*columns).dropna()
    aggs = [F.stddev_samp(c).alias(f"sd__{c}") for c in columns]
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i)]
    aggs += [F.covar_samp(a, b).alias(f"cv__{a}__{b}") for a, b in pairs]
    row = rows.agg(*aggs)
    structs = []
    for a, b in pairs:
        den = F.col(f"sd__{a}") * F.col(f"sd__{b}")
        r = F.when(den > 0, F.try_divide(F.col(f"cv__{a}__{b}"), den))
        r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


# ---------------------------------------------------------------------------
# DuckDB statements of the exploration tables.

def _explore_sql() -> dict[str, str]:
    from tripstack.functions.sql_text import cents_to_dec
    from tripstack.operators.derive import derived_fields_sql
    from tripstack.sources.trips import SCAN_TRIPS_SQL
    from tripstack.sources.zones import SCAN_ZONES_SQL
    trips = f"WITH trips AS ({SCAN_TRIPS_SQL}), derived AS (SELECT *, {derived_fields_sql()} FROM trips) "
    out = {}
    stack = " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, CASE WHEN {n} < {lo} THEN CAST({lo} AS DOUBLE) "
        f"WHEN {n} > {hi} THEN CAST({hi} AS DOUBLE) ELSE {n} END AS v FROM trips WHERE {n} IS NOT NULL"
        for n, lo, hi in HISTOGRAM_RANGES)
    nb = HISTOGRAM_BINS
    out["clipped_histograms"] = trips + (
        f", st AS ({stack}), r0 AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0 FROM st GROUP BY 1), "
        "r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
        "CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0), "
        f"rw AS (SELECT *, (hi - lo) / CAST({nb}.0 AS DOUBLE) AS w FROM r), "
        f"b0 AS (SELECT st.column_name, v, lo, w, least(greatest(CAST(floor((v - lo) / w) AS INTEGER), 0), {nb - 1}) AS b "
        "FROM st JOIN rw USING (column_name)), "
        "b1 AS (SELECT column_name, v, lo, w, CASE WHEN v < lo + b * w THEN b - 1 ELSE b END AS b FROM b0), "
        f"b2 AS (SELECT column_name, CASE WHEN b < {nb - 1} AND v >= lo + (b + 1) * w THEN b + 1 ELSE b END AS bin FROM b1), "
        "c AS (SELECT column_name, bin, count(*) AS trips FROM b2 GROUP BY ALL), "
        f"sk AS (SELECT column_name, lo, hi, w, CAST(unnest(range(0, {nb})) AS INTEGER) AS bin FROM rw) "
        "SELECT sk.column_name, sk.bin, lo + sk.bin * w AS bin_start, "
        f"CASE WHEN sk.bin = {nb - 1} THEN hi ELSE lo + (sk.bin + 1) * w END AS bin_end, "
        "CAST(coalesce(c.trips, 0) AS BIGINT) AS trips FROM sk LEFT JOIN c USING (column_name, bin)")
    meds = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST(median({c}) AS DOUBLE) AS median FROM trips"
                              for c in ("fare_amount", "tip_amount", "trip_distance"))
    out["column_medians"] = trips + meds
    hours = ", ".join(f"CAST(count(*) FILTER (WHERE hour = {h}) AS BIGINT) AS h{h}" for h in range(24))
    nullif = ", ".join(f"CASE WHEN h{h} = 0 THEN NULL ELSE h{h} END AS h{h}" for h in range(24))
    out["weekday_hour_heatmap"] = trips + (
        f"SELECT dayofweek, {nullif} FROM (SELECT dayofweek, {hours} FROM derived "
        "WHERE tpep_pickup_datetime IS NOT NULL GROUP BY dayofweek) ORDER BY dayofweek")
    rev = cents_to_dec("sum(CAST(CAST(fare_amount AS DECIMAL(18,2)) * 100 AS BIGINT))")
    out["monthly_revenue_trend"] = trips + (
        f"SELECT year, month, printf('%04d-%02d', year, month) AS month_year, CAST(count(*) AS BIGINT) AS trips, "
        f"{rev} AS revenue, CAST({rev} AS DOUBLE) / 1000000.0 AS revenue_millions FROM derived "
        "WHERE year BETWEEN 2022 AND 2024 AND fare_amount BETWEEN 0 AND 500 GROUP BY year, month ORDER BY year, month")
    out["top_zones_by_fare"] = trips + (
        f", zones AS ({SCAN_ZONES_SQL}) SELECT PULocationID, zone, borough, revenue FROM "
        f"(SELECT PULocationID, {rev} AS revenue FROM trips WHERE fare_amount BETWEEN 0 AND 500 "
        "GROUP BY PULocationID) p JOIN zones z ON p.PULocationID = z.zone_id WHERE zone IS NOT NULL "
        "ORDER BY revenue DESC, PULocationID LIMIT 20")
    cols = CORRELATION_COLUMNS
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i)]
    nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    corr = " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp({a}) * stddev_samp({b}) > 0 THEN "
        f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})))) END AS r "
        f"FROM complete" for a, b in pairs)
    out["correlation_matrix"] = trips + f", complete AS (SELECT * FROM trips WHERE {nn}) {corr}"
    return out


_SQL = _explore_sql()
CLIPPED_HISTOGRAMS_SQL = _SQL["clipped_histograms"]
COLUMN_MEDIANS_SQL = _SQL["column_medians"]
WEEKDAY_HOUR_HEATMAP_SQL = _SQL["weekday_hour_heatmap"]
MONTHLY_REVENUE_TREND_SQL = _SQL["monthly_revenue_trend"]
TOP_ZONES_BY_FARE_SQL = _SQL["top_zones_by_fare"]
CORRELATION_MATRIX_SQL = _SQL["correlation_matrix"]
