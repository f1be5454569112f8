"""Spreadsheet-style reports over uncleaned trips: zone enrichment, borough,
hour, route, payment and zone summaries, KPIs, slicer pivots and drill-down.

The zone dimension has a fixed 265 rows, so it is broadcast into the trip
scan; a trip row is never shuffled for a name lookup. Totals used for
shares are window sums over the already-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions.codes import PAYMENT_TYPES, lookup
from tripstack.functions.numeric import cents, cents_to_decimal, half_up_div, half_up_mean
from tripstack.operators.joins import small_side


MICROS_PER_MINUTE = 60_000_000


def _money(c: str) -> Column:
    return cents(F.col(c).cast("decimal(18,2)"))


def _money4(c: str) -> Column:
    return cents(F.col(c).cast("decimal(22,4)"), 4)


def _micros(minutes: str) -> Column:
    """Whole microseconds of a duration in minutes, as a decimal that sums exactly."""
    return F.rint(F.col(minutes) * F.lit(float(MICROS_PER_MINUTE))).cast("decimal(20,0)")


def _share(trips: Column, total: Column, precision: int = 5) -> Column:
    """trips / total * 100 rounded half away from zero to 2 places."""
    return F.when(total > 0, cents_to_decimal(half_up_div(trips * 10000, total), 2, precision))


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff zone and borough names by id; unknown ids give NULL."""
    pu = zones.select(F.col("zone_id").alias("_pu_id"), F.col("zone").alias("pickup_zone"),
                      F.col("borough").alias("pickup_borough"))
    do = zones.select(F.col("zone_id").alias("_do_id"), F.col("zone").alias("dropoff_zone"),
                      F.col("borough").alias("dropoff_borough"))
    out = (trips.join(small_side(pu), F.col("PULocationID") == F.col("_pu_id"), "left")
           .join(small_side(do), F.col("DOLocationID") == F.col("_do_id"), "left"))
    return out.drop("_pu_id", "_do_id")


def zone_reverse_lookup(zones: DataFrame) -> DataFrame:
    """Each distinct zone name -> lowest id with that name, its borough, and how many ids share it."""
    return (zones.where(F.col("zone").isNotNull()).groupBy("zone").agg(
        F.min("zone_id").alias("zone_id"),
        F.min_by("borough", "zone_id").alias("borough"),
        F.count(F.lit(1)).alias("ids_sharing"))
        .select("zone", F.col("zone_id").cast("smallint"), "borough", "ids_sharing"))


def quality_findings(trips: DataFrame) -> DataFrame:
    return trips.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fare_amount") < 0).alias("negative_fares"),
        F.count_if(F.col("passenger_count") == 0).alias("zero_passengers"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
        F.min("fare_amount").alias("min_fare"), F.max("fare_amount").alias("max_fare"))


# Default named conditions of the conditional totals: name and SQL predicate.
DEFAULT_CONDITIONS = [
    ("card", "payment_type = 1"),
    ("cash", "payment_type = 2"),
    ("zero_fare", "fare_amount = 0"),
    ("negative_fare", "fare_amount < 0"),
    ("long_trip", "trip_distance >= 10"),
]


def conditional_totals(trips: DataFrame, conditions: Sequence[tuple[str, str]] = DEFAULT_CONDITIONS,
                       measure: str = "fare_amount") -> DataFrame:
    """Count, sum and mean of a measure under several conditions, in one pass."""
    aggs = []
    for i, (_, text) in enumerate(conditions):
        cond = F.coalesce(F.expr(text), F.lit(False))
        aggs += [F.count_if(cond).alias(f"t{i}"),
                 F.sum(F.when(cond, _money(measure))).alias(f"s{i}"),
                 F.count(F.when(cond, F.col(measure))).alias(f"n{i}")]
    row = trips.agg(*aggs)
    structs = [F.struct(
        F.lit(name).alias("condition_name"), F.col(f"t{i}").alias("trips"),
        cents_to_decimal(F.coalesce(F.col(f"s{i}"), F.lit(0))).alias("fare_sum"),
        half_up_mean(F.coalesce(F.col(f"s{i}"), F.lit(0)), F.col(f"n{i}")).alias("fare_mean"))
        for i, (name, _) in enumerate(conditions)]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def borough_summary(derived_enriched: DataFrame) -> DataFrame:
    agg = derived_enriched.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_money("fare_amount")).alias("_rev"),
        F.sum(_money("tip_amount")).alias("_tip_s"), F.count("tip_amount").alias("_tip_n"),
        F.sum(_money4("price_per_mile")).alias("_ppm_s"), F.count("price_per_mile").alias("_ppm_n"))
    total = F.sum("trips").over(Window.partitionBy())
    return agg.select(
        "pickup_borough", "trips", _share(F.col("trips"), total).alias("share_pct"),
        cents_to_decimal(F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue"),
        half_up_mean("_tip_s", "_tip_n").alias("avg_tip"),
        F.when(F.col("_ppm_n") > 0, cents_to_decimal(half_up_div(
            F.col("_ppm_s"), F.col("_ppm_n") * 100))).alias("avg_price_per_mile"),
    ).orderBy(F.desc("trips"), F.asc_nulls_last("pickup_borough"))


def hourly_demand(derived: DataFrame) -> DataFrame:
    agg = (derived.where(F.col("hour").isNotNull()).groupBy("hour")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum(_money("fare_amount")).alias("_rev")))
    rev = F.coalesce(F.col("_rev"), F.lit(0))
    out = agg.select("hour", "trips", cents_to_decimal(rev).alias("revenue"),
                     cents_to_decimal(half_up_div(rev, F.col("trips"))).alias("revenue_per_trip"))
    everything = Window.partitionBy()
    return out.select(
        "hour", "trips", "revenue", "revenue_per_trip",
        (F.col("trips") == F.max("trips").over(everything)).alias("is_busiest"),
        (F.col("revenue_per_trip") == F.max("revenue_per_trip").over(everything)).alias("is_most_profitable"),
    ).orderBy("hour")


def route_matrix(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(_money("fare_amount")).alias("_rev"))
            .select("pickup_borough", "dropoff_borough", "trips",
                    cents_to_decimal(F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue"))
            .orderBy(F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("dropoff_borough")))


def payment_mix(trips: DataFrame) -> DataFrame:
    agg = trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return agg.select("payment_type", lookup("payment_type", PAYMENT_TYPES).alias("payment_desc"),
                      "trips", _share(F.col("trips"), total).alias("share_pct")
                      ).orderBy(F.asc_nulls_last("payment_type"))


def zone_revenue_summary(trips: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Top pickup ids by fare revenue, aggregated per id before naming them."""
    per_id = (trips.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID")
              .agg(F.count(F.lit(1)).alias("trips"), F.sum(_money("fare_amount")).alias("_rev")))
    named = enrich_zones(per_id.withColumn("DOLocationID", F.lit(None).cast("long")), zones)
    return (named.select("PULocationID", "pickup_zone", "pickup_borough", "trips",
                         cents_to_decimal(F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue"))
            .orderBy(F.desc("revenue"), "PULocationID").limit(top))


def dashboard_kpis(trips: DataFrame) -> DataFrame:
    row = trips.agg(F.count(F.lit(1)).alias("trips"),
                    F.sum(_money("fare_amount")).alias("_fs"), F.count("fare_amount").alias("_fn"),
                    F.sum(_money("tip_amount")).alias("_ts"), F.count("tip_amount").alias("_tn"))
    return row.select("trips", cents_to_decimal(F.coalesce(F.col("_fs"), F.lit(0))).alias("revenue"),
                      half_up_mean("_fs", "_fn").alias("avg_fare"), half_up_mean("_ts", "_tn").alias("avg_tip"))


def _slice(values, column: str) -> Column:
    if values is None:
        return F.lit(True)
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def sliced_pivot(enriched_derived: DataFrame, years=None, boroughs=None, payment_types=None) -> DataFrame:
    """Fare revenue by pickup borough and payment type under three slicers.

    A slicer left as None keeps every row, NULLs included; a list keeps rows
    whose value is in it.
    """
    rows = enriched_derived.where(_slice(years, "year") & _slice(boroughs, "pickup_borough")
                                  & _slice(payment_types, "payment_type"))
    return (rows.groupBy("pickup_borough", "payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(_money("fare_amount")).alias("_rev"))
            .select("pickup_borough", "payment_type", "trips",
                    cents_to_decimal(F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue"))
            .orderBy(F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("payment_type")))


def zone_report(derived: DataFrame, zones: DataFrame, zone: str, year_from: int = 2022,
                year_to: int = 2024) -> DataFrame:
    """Drill-down for every zone id carrying ``zone`` as its name."""
    return report_on_zones(derived, zones.where(F.col("zone") == F.lit(zone)), year_from, year_to)


def report_on_zones(derived: DataFrame, zones: DataFrame, year_from: int = 2022, year_to: int = 2024) -> DataFrame:
    """One row per given zone: revenue, trips, means, and the share of all trips' revenue.

    Per-id partial sums come from one aggregate over the year range; the
    grand total for the share is a window over those per-id rows.
    """
    rows = derived.where(F.col("year").between(year_from, year_to))
    per_id = rows.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_money("fare_amount")).alias("_rev"),
        F.sum(_money("tip_amount")).alias("_tip_s"), F.count("tip_amount").alias("_tip_n"),
        F.sum(_micros("duration_min")).alias("_dur_s"), F.count("duration_min").alias("_dur_n"),
        F.sum(_money4("price_per_mile")).alias("_ppm_s"), F.count("price_per_mile").alias("_ppm_n"))
    total = rows.agg(F.sum(_money("fare_amount"))).first()[0] or 0
    joined = zones.join(per_id, F.col("zone_id") == F.col("PULocationID"), "left")
    rev = F.coalesce(F.col("_rev"), F.lit(0))
    dur = F.when(F.col("_dur_n") > 0, cents_to_decimal(half_up_div(
        F.col("_dur_s") * 100, F.col("_dur_n") * MICROS_PER_MINUTE)))
    return joined.select(
        F.col("zone_id").cast("smallint"), "zone", "borough",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        cents_to_decimal(rev).alias("revenue"),
        half_up_mean("_tip_s", "_tip_n").alias("avg_tip"), dur.alias("avg_duration_min"),
        F.when(F.col("_ppm_n") > 0, cents_to_decimal(half_up_div(
            F.col("_ppm_s"), F.col("_ppm_n") * 100))).alias("avg_price_per_mile"),
        (cents_to_decimal(half_up_div(rev * 10000, F.lit(total))) if total != 0
         else F.lit(None).cast("decimal(18,2)")).alias("revenue_share_pct"),
    ).orderBy("zone_id")


def pivot_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fare revenue by pickup borough, pickup year and payment type, with every subtotal.

    A column that is totalled is NULL and its flag (all_boroughs, all_years,
    all_payment_types) true; a missing value is NULL with a false flag. The
    subtotals are made from the sums per zone, not from trips.
    """
    keys = ["pickup_borough", "year", "payment_type"]
    per_zone = trips.groupBy("PULocationID", F.year("tpep_pickup_datetime").alias("year"), "payment_type").agg(
        F.count("*").alias("trips"), F.sum(_money("fare_amount")).alias("cents"))
    named = enrich_zones(per_zone.withColumn("DOLocationID", F.lit(None).cast("long")), zones)
    flags = [F.grouping(key).cast("boolean").alias(flag) for key, flag in zip(keys, ("all_boroughs", "all_years", "all_payment_types"))]
    totals = named.cube(*keys).agg(*flags, F.sum("trips").alias("trips"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    return totals.where("trips IS NOT NULL").select(
        *keys, "all_boroughs", "all_years", "all_payment_types", "trips", cents_to_decimal(F.col("cents")).alias("revenue"))


# ---------------------------------------------------------------------------
# DuckDB statements of the reports (default parameters).

def _reports_sql() -> dict[str, str]:
    from tripstack.functions.sql_text import cents_to_dec, half_up_div, mean_half_up
    from tripstack.operators.derive import derived_fields_sql
    from tripstack.sources.trips import SCAN_TRIPS_SQL
    from tripstack.sources.zones import SCAN_ZONES_SQL

    base = (f"WITH trips AS ({SCAN_TRIPS_SQL}), zones AS ({SCAN_ZONES_SQL}), "
            f"derived AS (SELECT *, {derived_fields_sql()} FROM trips), "
            "enriched AS (SELECT t.*, pz.zone AS pickup_zone, pz.borough AS pickup_borough, "
            "dz.zone AS dropoff_zone, dz.borough AS dropoff_borough FROM derived t "
            "LEFT JOIN zones pz ON t.PULocationID = pz.zone_id LEFT JOIN zones dz ON t.DOLocationID = dz.zone_id) ")
    money = "CAST(CAST({} AS DECIMAL(18,2)) * 100 AS BIGINT)"
    money4 = "CAST(CAST({} AS DECIMAL(22,4)) * 10000 AS BIGINT)"
    rev = cents_to_dec(f"coalesce(sum({money.format('fare_amount')}), 0)")

    def mean2(col):
        return mean_half_up(f"sum({money.format(col)})", f"count({col})")

    def mean_ppm():
        ppm_sum = f"sum({money4.format('price_per_mile')})"
        return (f"CASE WHEN count(price_per_mile) > 0 THEN "
                f"{cents_to_dec(half_up_div(ppm_sum, 'count(price_per_mile) * 100'))} END")

    def share(trips, total, p=5):
        return f"CASE WHEN {total} > 0 THEN {cents_to_dec(half_up_div(f'{trips} * 10000', total), p)} END"

    out = {}
    out["quality_findings"] = base + (
        "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE fare_amount < 0) AS BIGINT) AS negative_fares, "
        "CAST(count(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS zero_passengers, "
        "CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_passengers, "
        "min(fare_amount) AS min_fare, max(fare_amount) AS max_fare FROM trips")
    conds = " UNION ALL ".join(
        f"SELECT '{n}' AS condition_name, CAST(count(*) AS BIGINT) AS trips, "
        f"{rev} AS fare_sum, {mean2('fare_amount')} AS fare_mean FROM trips WHERE coalesce({t}, false)"
        for n, t in DEFAULT_CONDITIONS)
    out["conditional_totals"] = base + conds
    keys = "pickup_borough, year, payment_type"
    flags = ", ".join(f"grouping({k}) = 1 AS {flag}" for k, flag in zip(
        keys.split(", "), ("all_boroughs", "all_years", "all_payment_types")))
    out["pivot_subtotals"] = base + (
        f"SELECT {keys}, {flags}, CAST(count(*) AS BIGINT) AS trips, {rev} AS revenue "
        f"FROM enriched GROUP BY CUBE ({keys}) HAVING count(*) > 0")
    out["enrich_zones"] = base + (
        "SELECT source_file, tpep_pickup_datetime, PULocationID, DOLocationID, fare_amount, tip_amount, "
        "pickup_zone, pickup_borough, dropoff_zone, dropoff_borough FROM enriched")
    out["zone_reverse_lookup"] = base + (
        "SELECT zone, CAST(min(zone_id) AS SMALLINT) AS zone_id, arg_min(borough, zone_id) AS borough, "
        "CAST(count(*) AS BIGINT) AS ids_sharing FROM zones WHERE zone IS NOT NULL GROUP BY zone")
    out["borough_summary"] = base + (
        f"SELECT pickup_borough, trips, {share('trips', 'sum(trips) OVER ()')} AS share_pct, revenue, avg_tip, "
        f"avg_price_per_mile FROM (SELECT pickup_borough, CAST(count(*) AS BIGINT) AS trips, {rev} AS revenue, "
        f"{mean2('tip_amount')} AS avg_tip, {mean_ppm()} AS avg_price_per_mile FROM enriched GROUP BY pickup_borough)")
    out["hourly_demand"] = base + (
        "SELECT hour, trips, revenue, revenue_per_trip, trips = max(trips) OVER () AS is_busiest, "
        "revenue_per_trip = max(revenue_per_trip) OVER () AS is_most_profitable FROM ("
        f"SELECT hour, CAST(count(*) AS BIGINT) AS trips, {rev} AS revenue, "
        f"{cents_to_dec(half_up_div('coalesce(sum(' + money.format('fare_amount') + '), 0)', 'count(*)'))} AS revenue_per_trip "
        "FROM derived WHERE hour IS NOT NULL GROUP BY hour) ORDER BY hour")
    out["route_matrix"] = base + (
        f"SELECT pickup_borough, dropoff_borough, CAST(count(*) AS BIGINT) AS trips, {rev} AS revenue "
        "FROM enriched GROUP BY pickup_borough, dropoff_borough")
    labels = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_TYPES)
    out["payment_mix"] = base + (
        f"SELECT payment_type, CASE payment_type {labels} END AS payment_desc, trips, "
        f"{share('trips', 'sum(trips) OVER ()')} AS share_pct FROM "
        "(SELECT payment_type, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY payment_type)")
    out["zone_revenue_summary"] = base + (
        f"SELECT PULocationID, pickup_zone, pickup_borough, CAST(count(*) AS BIGINT) AS trips, {rev} AS revenue "
        "FROM enriched WHERE PULocationID IS NOT NULL GROUP BY PULocationID, pickup_zone, pickup_borough "
        "ORDER BY revenue DESC, PULocationID LIMIT 10")
    out["dashboard_kpis"] = base + (
        f"SELECT CAST(count(*) AS BIGINT) AS trips, {rev} AS revenue, {mean2('fare_amount')} AS avg_fare, "
        f"{mean2('tip_amount')} AS avg_tip FROM trips")
    out["sliced_pivot"] = base + (
        f"SELECT pickup_borough, payment_type, CAST(count(*) AS BIGINT) AS trips, {rev} AS revenue "
        "FROM enriched GROUP BY pickup_borough, payment_type")
    out["zone_report"] = base + (
        ", yr AS (SELECT * FROM derived WHERE year BETWEEN 2022 AND 2024), "
        f"total AS (SELECT coalesce(sum({money.format('fare_amount')}), 0) AS t FROM yr), "
        "top AS (SELECT z.zone FROM derived d JOIN zones z ON d.PULocationID = z.zone_id "
        f"WHERE z.zone IS NOT NULL GROUP BY d.PULocationID, z.zone ORDER BY coalesce(sum({money.format('fare_amount')}), 0) DESC, "
        "d.PULocationID LIMIT 1), "
        f"per_id AS (SELECT PULocationID, count(*) AS trips, coalesce(sum({money.format('fare_amount')}), 0) AS rev_c, "
        f"{mean2('tip_amount')} AS avg_tip, CAST(round(avg(duration_min), 2) AS DECIMAL(18,2)) AS avg_duration_min, "
        f"{mean_ppm()} AS avg_price_per_mile FROM yr GROUP BY PULocationID) "
        "SELECT z.zone_id, z.zone, z.borough, CAST(coalesce(p.trips, 0) AS BIGINT) AS trips, "
        f"{cents_to_dec('coalesce(p.rev_c, 0)')} AS revenue, p.avg_tip, p.avg_duration_min, p.avg_price_per_mile, "
        f"CASE WHEN total.t <> 0 THEN {cents_to_dec(half_up_div('coalesce(p.rev_c, 0) * 10000', 'total.t'))} END "
        "AS revenue_share_pct FROM zones z JOIN top ON z.zone = top.zone CROSS JOIN total "
        "LEFT JOIN per_id p ON p.PULocationID = z.zone_id ORDER BY z.zone_id")
    return out


_SQL = _reports_sql()
QUALITY_FINDINGS_SQL = _SQL["quality_findings"]
CONDITIONAL_TOTALS_SQL = _SQL["conditional_totals"]
ENRICH_ZONES_SQL = _SQL["enrich_zones"]
PIVOT_SUBTOTALS_SQL = _SQL["pivot_subtotals"]
ZONE_REVERSE_LOOKUP_SQL = _SQL["zone_reverse_lookup"]
BOROUGH_SUMMARY_SQL = _SQL["borough_summary"]
HOURLY_DEMAND_SQL = _SQL["hourly_demand"]
ROUTE_MATRIX_SQL = _SQL["route_matrix"]
PAYMENT_MIX_SQL = _SQL["payment_mix"]
ZONE_REVENUE_SUMMARY_SQL = _SQL["zone_revenue_summary"]
DASHBOARD_KPIS_SQL = _SQL["dashboard_kpis"]
SLICED_PIVOT_SQL = _SQL["sliced_pivot"]
ZONE_REPORT_SQL = _SQL["zone_report"]
