"""Queries on the stored warehouse, and counts per column, rule and zone, against plain computations."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.trip_rows import frame, trip
from tripstack.operators.clean import cleaning_reject_counts, clean_trips, rejected_trips
from tripstack.plans import inputs, trip_reports

FOLDER = tables("sf0.001")


def test_rejects_by_part_of_the_rule(spark):
    rows = [trip("fine"), trip("fare", fare_amount=600.0), trip("fare and distance", fare_amount=-1.0, trip_distance=0.0),
            trip("no pickup", tpep_pickup_datetime=None), trip("no passengers", passenger_count=None), trip("missing", RatecodeID=None)]
    trips = frame(spark, rows)
    rejects = rejected_trips(trips)
    assert rejects.count() == trips.count() - clean_trips(trips).count() == 5
    found = {r.rule: (r.failed_rows, r.only_rows, r.only_fare) for r in cleaning_reject_counts(rejects).collect()}
    assert found == {"fare": (2, 1, Decimal("600.00")), "distance": (1, 0, Decimal("0.00")), "passengers": (1, 1, Decimal("16.00")),
                     "duration": (1, 0, Decimal("0.00")), "period": (1, 0, Decimal("0.00")), "missing": (1, 1, Decimal("16.00"))}
    assert cleaning_reject_counts(rejects.limit(0)).where("failed_rows = 0").count() == 6
    assert trip_reports.cleaning_rejects(spark, FOLDER).count() == 6


def test_zone_report_by_id_covers_all_zones(spark):
    report = trip_reports.zone_report_by_id(spark, FOLDER)
    few = trip_reports.zone_report_by_id(spark, FOLDER, [132, 161])
    assert report.count() == 265 and few.count() == 2
    assert few.exceptAll(report).count() == 0
    known = inputs.derived(spark, FOLDER).where("year BETWEEN 2022 AND 2024 AND PULocationID BETWEEN 1 AND 265")
    assert report.agg(F.sum("trips")).first()[0] == known.count()
