"""Parameterized reports against brute-force DuckDB queries."""

from decimal import Decimal

from tests.compare import duck
from tests.conftest import tables
from tripstack.operators import reports
from tripstack.operators.derive import derived_fields_sql
from tripstack.plans import inputs, trip_reports
from tripstack.sources.trips import SCAN_TRIPS_SQL
from tripstack.sources.zones import SCAN_ZONES_SQL

FOLDER = tables("sf0.01")
BASE = (f"WITH trips AS ({SCAN_TRIPS_SQL}), zones AS ({SCAN_ZONES_SQL}), "
        f"d AS (SELECT t.*, {derived_fields_sql()}, z.borough AS pickup_borough FROM trips t "
        "LEFT JOIN zones z ON t.PULocationID = z.zone_id) ")


def test_slicers_keep_only_listed_values(spark):
    years, boroughs, payments = [2023], None, [1, 2]
    got = trip_reports.sliced_pivot(spark, FOLDER, years=years, boroughs=boroughs, payment_types=payments)
    _, rows = duck(FOLDER, BASE + "SELECT pickup_borough, payment_type, count(*), "
                   "sum(CAST(fare_amount AS DECIMAL(18,2))) FROM d WHERE year = 2023 AND payment_type IN (1, 2) "
                   "GROUP BY ALL")
    expected = {(b, p): (n, s) for b, p, n, s in rows}
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == expected


def test_zone_report_for_a_shared_name(spark):
    zones = inputs.zones(spark, FOLDER)
    shared = (zones.groupBy("zone").count().where("count > 1 AND zone IS NOT NULL")
              .orderBy("zone").first())
    if shared is None:
        return
    got = trip_reports.zone_report(spark, FOLDER, zone=shared["zone"], year_from=2023, year_to=2023).collect()
    assert len(got) == shared["count"]
    _, total = duck(FOLDER, BASE + "SELECT sum(CAST(fare_amount AS DECIMAL(18,2))) FROM d WHERE year = 2023")
    _, per_id = duck(FOLDER, BASE + "SELECT PULocationID, count(*), sum(CAST(fare_amount AS DECIMAL(18,2))) "
                     "FROM d WHERE year = 2023 GROUP BY 1")
    by_id = {i: (n, s) for i, n, s in per_id}
    for r in got:
        n, s = by_id.get(r["zone_id"], (0, Decimal("0")))
        assert r["trips"] == n and r["revenue"] == (s or Decimal("0")).quantize(Decimal("0.01"))
        share = (Decimal(s or 0) * 100 / total[0][0]).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert r["revenue_share_pct"] == share


def test_custom_conditions(spark):
    conds = [("airport", "RatecodeID = 2"), ("night", "hour(tpep_pickup_datetime) < 6")]
    got = {r[0]: r for r in reports.conditional_totals(inputs.trips(spark, FOLDER), conds).collect()}
    for name, text in conds:
        _, rows = duck(FOLDER, f"WITH trips AS ({SCAN_TRIPS_SQL}) SELECT count(*), "
                       f"coalesce(sum(CAST(fare_amount AS DECIMAL(18,2))), 0) FROM trips WHERE {text}")
        assert (got[name]["trips"], got[name]["fare_sum"]) == (rows[0][0], rows[0][1])
