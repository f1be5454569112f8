"""Edge cases of derivation, cleaning and fact conforming on hand-built trips."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.trip_rows import frame, trip
from tripstack.operators.clean import clean_trips
from tripstack.operators.derive import derive_trip_fields
from tripstack.operators.warehouse import conform_fact, valid_keys_condition

P = dt.datetime(2023, 3, 6, 8, 0, 0)

CASES = [
    # case, changes, in clean, in fact
    ("base", {}, True, True),
    ("fare0", {"fare_amount": 0.0}, True, True),
    ("fare500", {"fare_amount": 500.0}, True, True),
    ("dist200", {"trip_distance": 200.0}, True, True),
    ("dur60s", {"tpep_dropoff_datetime": P + dt.timedelta(seconds=60)}, True, True),
    ("dur18000s", {"tpep_dropoff_datetime": P + dt.timedelta(seconds=18000)}, True, True),
    ("fare_neg", {"fare_amount": -0.01}, False, False),
    ("fare_high", {"fare_amount": 500.01}, False, False),
    ("fare_null", {"fare_amount": None}, False, False),
    ("dist_min", {"trip_distance": 0.001}, True, True),
    ("dist0", {"trip_distance": 0.0}, False, False),
    ("dist_high", {"trip_distance": 200.01}, False, False),
    ("dur59s", {"tpep_dropoff_datetime": P + dt.timedelta(seconds=59)}, False, False),
    ("dur18001s", {"tpep_dropoff_datetime": P + dt.timedelta(seconds=18001)}, False, False),
    ("pass0", {"passenger_count": 0.0}, False, False),
    ("pass_null", {"passenger_count": None}, False, False),
    ("pass_nan", {"passenger_count": float("nan")}, False, False),
    ("year2021", {"tpep_pickup_datetime": dt.datetime(2021, 12, 31, 8, 0, 0),
                  "tpep_dropoff_datetime": dt.datetime(2021, 12, 31, 8, 12, 30)}, False, False),
    ("pickup_null", {"tpep_pickup_datetime": None}, False, False),
    ("tip002", {"tip_amount": 0.02}, True, True),
    ("tip_neg", {"tip_amount": -1.0}, True, True),
    ("tiny_fare", {"fare_amount": 0.01, "tip_amount": 50.0}, True, True),
    ("rate99", {"RatecodeID": 99.0}, True, False),
    ("vendor6", {"VendorID": 6}, True, False),
    ("vendor_null", {"VendorID": None}, True, False),
    ("zone266", {"PULocationID": 266}, True, False),
    ("pay0", {"payment_type": 0}, True, False),
]


@pytest.fixture(scope="module")
def rows(spark):
    from tripstack.functions.numeric import nan_to_null
    df = frame(spark, [trip(c, **ch) for c, ch, _, _ in CASES])
    return df.withColumn("passenger_count", nan_to_null("passenger_count"))


def test_base_trip_derivations(rows):
    r = derive_trip_fields(rows.where("case = 'base'")).first()
    assert r["duration_min"] == 12.5 and r["hour"] == 8 and r["dayofweek"] == 0
    assert r["day_name"] == "Monday" and r["month_year"] == "2023-03"
    assert r["tip_pct"] == 18.75 and r["price_per_mile"] == 6.4


def test_clean_and_fact_membership(rows):
    kept = clean_trips(rows, keep_extra=("case",))
    clean = {r["case"] for r in kept.collect()}
    fact_cases = {r["case"] for r in kept.where(valid_keys_condition()).collect()}
    assert conform_fact(kept).count() == len(fact_cases)
    for case, _, in_clean, in_fact in CASES:
        assert (case in clean) == in_clean, case
        assert (case in fact_cases) == in_fact, case


def test_ratio_rounding_and_clipping(rows):
    clean = clean_trips(rows, keep_extra=("case",))
    by_case = {r["case"]: r for r in clean.collect()}
    assert by_case["fare0"]["tip_pct"] == 0.0
    assert by_case["tip002"]["tip_pct"] == 0.12  # half to even on the scaled double
    assert by_case["tip_neg"]["tip_pct"] == -6.25
    assert by_case["dist_min"]["price_per_mile"] == 16000.0
    fact = {(r["fare_amount"], r["tip_amount"], r["trip_distance"]): r for r in conform_fact(clean).collect()}
    assert fact[(Decimal("16.00"), Decimal("-1.00"), Decimal("2.50"))]["tip_pct"] == Decimal("0.00")
    assert fact[(Decimal("0.01"), Decimal("50.00"), Decimal("2.50"))]["tip_pct"] == Decimal("99999.99")
    assert fact[(Decimal("16.00"), Decimal("3.00"), Decimal("0.00"))]["price_per_mile"] == Decimal("16000.0000")


def test_decimal_overflow_fails_the_load(spark):
    df = frame(spark, [trip("big", trip_distance=150.0, fare_amount=400.0,
                            tpep_dropoff_datetime=P + dt.timedelta(minutes=200))])
    clean = clean_trips(df).withColumn("extra", F.lit(12345678.0))
    with pytest.raises(Exception):
        conform_fact(clean).collect()


def test_duration_ignores_session_time_zone(spark):
    """A trip across a daylight-saving change lasts its wall-clock minutes."""
    df = frame(spark, [trip("dst", tpep_pickup_datetime=dt.datetime(2024, 3, 10, 1, 48, 45),
                            tpep_dropoff_datetime=dt.datetime(2024, 3, 10, 2, 5, 55))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert derive_trip_fields(df).first()["duration_min"] == 1030 / 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
