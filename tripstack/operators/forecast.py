"""Hourly demand forecasts per pickup zone.

A zone's trips in an hour are expected to be its usual number for that
weekday and hour, scaled by how busy the zone has been lately. Zones with few
trips borrow from the city's weekly pattern: the fewer trips a zone has had,
the closer its pattern is to the city's. All of it follows from counts per
zone, weekday and hour, a table of fixed size, which is the stored model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days before the month that the model learns from, and days that show how busy a zone is now.
PATTERN_DAYS, RECENT_DAYS = 364, 56
#: Trips that the city's pattern counts for in each zone's own.
CITY_TRIPS = 200.0
#: The last same weekday that lies before every day of a month.
NAIVE_DAYS = 35
HOUR_START = "timestampadd(HOUR, hour, CAST(day AS TIMESTAMP_NTZ))"


def fit_demand(clean: DataFrame, month: dt.date) -> DataFrame:
    """Expected trips per PULocationID, weekday and hour in the month that starts at ``month``.

    Only trips picked up before the month count. Every zone seen by then gets
    all 168 hours of a week.
    """
    start = F.lit(dt.datetime(month.year, month.month, 1)).cast("timestamp_ntz")
    before = clean.where(F.col("tpep_pickup_datetime") < start)
    day = F.to_date("tpep_pickup_datetime")
    since = lambda days: day >= F.date_sub(F.to_date(start), days)
    counts = before.groupBy("PULocationID", F.weekday("tpep_pickup_datetime").alias("weekday"), F.hour("tpep_pickup_datetime").alias("hour")).agg(
        F.count_if(since(PATTERN_DAYS)).alias("trips"), F.count_if(since(RECENT_DAYS)).alias("recent"))
    first_day = before.where(since(PATTERN_DAYS)).agg(F.min(day).alias("first_day"))
    zones = counts.groupBy("PULocationID").agg(F.sum("trips").alias("zone_trips"), F.sum("recent").alias("zone_recent"))
    week = counts.sparkSession.range(168).select(F.expr("int(id div 24)").alias("weekday"), F.expr("int(id % 24)").alias("hour"))
    city = (week.join(counts, ["weekday", "hour"], "left").groupBy("weekday", "hour").agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("city"))
            .crossJoin(F.broadcast(counts.agg(F.sum("trips").alias("all_trips")))))
    city = city.select("weekday", "hour", F.coalesce(F.try_divide("city", "all_trips"), F.lit(1 / 168)).alias("city_share"))
    share = (F.coalesce("trips", F.lit(0)) + CITY_TRIPS * F.col("city_share")) / (F.col("zone_trips") + CITY_TRIPS)
    known_days = F.coalesce(F.datediff(F.to_date(start), F.col("first_day")), F.lit(1))
    weekly = (F.col("zone_trips") / known_days + F.col("zone_recent") / F.least(known_days, F.lit(RECENT_DAYS))) / 2 * 7
    return (zones.crossJoin(F.broadcast(city)).crossJoin(F.broadcast(first_day))
            .join(counts.drop("recent"), ["PULocationID", "weekday", "hour"], "left")
            .select("PULocationID", "weekday", "hour", (weekly * share).alias("expected")))


def forecast_month(model: DataFrame, clean: DataFrame, month: dt.date) -> DataFrame:
    """Per zone and hour of the month: the trips that happened, those 35 days earlier, and the forecast."""
    first = F.lit(dt.date(month.year, month.month, 1))
    days = clean.sparkSession.range(1).select(F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    hours = model.join(F.broadcast(days.withColumn("weekday", F.weekday("day"))), "weekday").select(
        "PULocationID", F.expr(HOUR_START).alias("hour_start"), "expected")
    near = clean.where(F.to_date("tpep_pickup_datetime").between(F.date_sub(first, NAIVE_DAYS), F.last_day(first)))
    counts = (near.groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("day"), F.hour("tpep_pickup_datetime").alias("hour"))
              .agg(F.count("*").alias("n")).withColumn("hour_start", F.expr(HOUR_START)))
    shifted = counts.select("PULocationID", F.inline(F.array(
        F.struct(F.col("hour_start"), F.col("n").alias("trips"), F.lit(0).cast("long").alias("naive")),
        F.struct(F.expr(f"hour_start + INTERVAL {NAIVE_DAYS} DAY").alias("hour_start"), F.lit(0).cast("long").alias("trips"), F.col("n").alias("naive")))))
    known = shifted.groupBy("PULocationID", "hour_start").agg(F.sum("trips").alias("trips"), F.sum("naive").alias("naive"))
    return hours.join(known, ["PULocationID", "hour_start"], "left").select(
        "PULocationID", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("naive", F.lit(0)).alias("naive"),
        F.col("expected").alias("forecast"))
