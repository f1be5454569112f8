"""Trips under way at once, by a sweep over their starts and ends.

Every trip adds one at its start and takes one away at its end; the running
sum is the number of trips under way. A sweep covers one zone and one day: a
trip that crosses midnight starts anew at the beginning of the next day, so
days need nothing from each other and are swept by separate tasks. Changes at
the same instant are summed before any shuffle. A day has 86,400 seconds, so
the busiest zone's sweep stays short however many trips it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.operators.clean import CLEAN_TRIPS_SQL


def trips_in_progress(trips: DataFrame, zone: str = "PULocationID", start: str = "tpep_pickup_datetime",
                      end: str = "tpep_dropoff_datetime") -> DataFrame:
    """The most trips under way at once per ``zone`` and day, and since when.

    Columns: zone, day, peak_trips and peak_start, the first instant of the
    day with that many. A trip is under way from its start up to, but not
    including, its end; trips that end before they start or at once don't
    count.
    """
    last_day = F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    days = trips.where(F.col(start) < F.col(end)).select(
        zone, F.col(start).alias("start"), F.col(end).alias("end"),
        F.explode(F.sequence(F.to_date(start), last_day)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    changes = days.select(zone, "day", F.inline(F.array(
        F.struct(F.greatest(F.col("start"), midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least(F.col("end"), next_midnight).alias("at"), F.lit(-1).alias("change")))))
    summed = changes.groupBy(zone, "day", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(zone, "day").orderBy("at"))
    busiest = F.min(F.struct((-F.col("running")).alias("fewer"), "at"))
    return (summed.withColumn("running", running).groupBy(zone, "day").agg(busiest.alias("busiest"))
            .select(zone, "day", (-F.col("busiest.fewer")).alias("peak_trips"), F.col("busiest.at").alias("peak_start")))


# DuckDB statement of the same table over the clean trips.
TRIPS_IN_PROGRESS_SQL = f"""
WITH days AS (
    SELECT PULocationID, tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e,
           unnest(generate_series(date_trunc('day', tpep_pickup_datetime)::TIMESTAMP,
                                  date_trunc('day', tpep_dropoff_datetime - INTERVAL 1 MICROSECOND)::TIMESTAMP,
                                  INTERVAL 1 DAY)) AS d
    FROM ({CLEAN_TRIPS_SQL})),
parts AS (SELECT PULocationID, d, greatest(s, d) AS s, e FROM days),
counted AS (
    SELECT p.PULocationID, p.d, p.s, count(*) AS n
    FROM (SELECT DISTINCT PULocationID, d, s FROM parts) p
    JOIN parts o ON o.PULocationID = p.PULocationID AND o.d = p.d AND o.s <= p.s AND o.e > p.s
    GROUP BY ALL)
SELECT PULocationID, CAST(d AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, arg_max(s, (n, -epoch_us(s))) AS peak_start
FROM counted GROUP BY PULocationID, d
"""
