"""The demand forecast beats the naive one and never looks ahead."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import tables
from tripstack.operators.forecast import fit_demand, forecast_month
from tripstack.plans import inputs
from tripstack.plans.trip_studies import zone_demand_forecast

MONTH = dt.date(2024, 11, 1)


def test_forecast_beats_the_same_hour_five_weeks_earlier(spark, tmp_path):
    found = zone_demand_forecast(spark, tables(), out_dir=str(tmp_path)).cache()
    clean = inputs.clean(spark, tables()).cache()
    zones = clean.where(F.col("tpep_pickup_datetime") < F.lit("2024-11-01").cast("timestamp_ntz")).select("PULocationID").distinct()
    assert found.count() == zones.count() * 30 * 24 == found.select("PULocationID", "hour_start").distinct().count()
    assert found.where("forecast IS NULL OR forecast < 0").count() == 0
    error = lambda guess: F.avg(F.pow(F.col(guess) - F.col("trips"), 2))
    forecast, naive = found.agg(error("forecast"), error("naive")).first()
    assert forecast < 0.7 * naive
    happened = clean.join(zones, "PULocationID", "left_semi").where(F.date_format("tpep_pickup_datetime", "yyyy-MM") == "2024-11")
    assert found.agg(F.sum("trips")).first()[0] == happened.count()
    hour = found.orderBy(F.desc("naive"), "PULocationID", "hour_start").first()
    earlier = hour.hour_start - dt.timedelta(days=35)
    pickup = F.col("tpep_pickup_datetime")
    same = clean.where((F.col("PULocationID") == hour.PULocationID) & (pickup >= F.lit(earlier)) & (pickup < F.lit(earlier + dt.timedelta(hours=1))))
    assert hour.naive == same.count()


def test_later_trips_change_no_forecast(spark):
    clean = inputs.clean(spark, tables("sf0.001"))
    earlier = clean.where(F.col("tpep_pickup_datetime") < F.lit("2024-11-01").cast("timestamp_ntz"))
    columns = ["PULocationID", "hour_start", F.round("forecast", 9)]
    both = [forecast_month(fit_demand(rows, MONTH), rows, MONTH).select(*columns) for rows in (clean, earlier)]
    assert both[0].exceptAll(both[1]).count() == 0 and both[0].count() == both[1].count() > 0


def test_no_trips_before_the_month(spark):
    clean = inputs.clean(spark, tables("sf0.001")).where(F.lit(False))
    assert forecast_month(fit_demand(clean, MONTH), clean, MONTH).count() == 0
