"""Hours with unusual demand, against robust baselines per zone, weekday and hour.

Medians are taken over all days, days without trips included. Those days are
never made into rows: each zone, weekday and hour gathers its counts of trips,
at most one per day, and zeros are added within the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.operators.clean import CLEAN_TRIPS_SQL
from tripstack.sources.trips import SCAN_TRIPS_SQL

#: Standard deviations of normally distributed values in one median absolute deviation.
MAD_SCALE = 1.4826


def _median(values: Column) -> Column:
    """Median of an array that isn't empty; the mean of the middle two if their number is even."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def zone_demand_anomalies(clean: DataFrame, months: DataFrame, limit: float = 3.0) -> DataFrame:
    """Zones' hours whose trips lie more than ``limit`` deviations from the median of their weekday and hour.

    ``months`` (source_year, source_month) are those whose days count. A
    deviation is at least that of one trip. Columns: PULocationID, day, hour,
    demand, typical and score.
    """
    first = F.make_date("source_year", "source_month", F.lit(1))
    days = (months.dropna().distinct().select(F.explode(F.sequence(first, F.last_day(first))).alias("day"))
            .groupBy(F.weekday("day").alias("weekday")).agg(F.collect_list("day").alias("days")))
    counts = (clean.groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("day"), "hour").agg(F.count("*").alias("demand"))
              .groupBy("PULocationID", F.weekday("day").alias("weekday"), "hour")
              .agg(F.map_from_entries(F.collect_list(F.struct("day", "demand"))).alias("trips")))
    demand = F.transform("days", lambda day: F.coalesce(F.try_element_at("trips", day), F.lit(0)))
    typical = counts.join(F.broadcast(days), "weekday").withColumn("demand", demand).withColumn("typical", _median(F.col("demand")))
    spread = _median(F.transform("demand", lambda n: F.abs(n - F.col("typical"))))
    scored = typical.withColumn("unit", MAD_SCALE * F.greatest(spread, F.lit(1.0)))
    rows = F.transform(F.arrays_zip("days", "demand"), lambda x: F.struct(
        x.days.alias("day"), x.demand.alias("demand"), ((x.demand - F.col("typical")) / F.col("unit")).alias("score")))
    found = scored.select("PULocationID", "hour", "typical", F.inline(F.filter(rows, lambda x: F.abs(x.score) > limit)))
    return found.select("PULocationID", "day", "hour", "demand", "typical", "score")


# DuckDB statement of the same table, with a row for every zone, day and hour.
ZONE_DEMAND_ANOMALIES_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
months AS (SELECT DISTINCT make_date(source_year, source_month, 1) AS m FROM ({SCAN_TRIPS_SQL}) WHERE source_month IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(m::TIMESTAMP, last_day(m)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM months),
counts AS (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS day, hour, count(*) AS n FROM clean GROUP BY ALL),
demand AS (
    SELECT z.PULocationID, d.day, h.hour, coalesce(c.n, 0) AS demand
    FROM (SELECT DISTINCT PULocationID FROM clean) z, days d, (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
    LEFT JOIN counts c ON c.PULocationID = z.PULocationID AND c.day = d.day AND c.hour = h.hour),
typical AS (SELECT *, median(demand) OVER (PARTITION BY PULocationID, dayofweek(day), hour) AS typical FROM demand),
spread AS (SELECT *, median(abs(demand - typical)) OVER (PARTITION BY PULocationID, dayofweek(day), hour) AS spread FROM typical),
scored AS (SELECT *, (demand - typical) / (CAST({MAD_SCALE} AS DOUBLE) * greatest(spread, 1)) AS score FROM spread)
SELECT PULocationID, day, hour, CAST(demand AS BIGINT) AS demand, typical, score FROM scored WHERE abs(score) > 3
"""
