"""Star-schema load: ids, idempotent reruns, constraints, and month upserts."""

import pytest

from tests.conftest import tables

FOLDER = tables("sf0.001")


def test_integrity_counts_violations(spark):
    """Made-up fact and dimension rows with known key violations."""
    from tripstack.operators.warehouse import integrity_violations
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 2), (1, 9, 1, 1, 1, None), (None, 1, 7, 1, 300, 2)],
        "trip_id long, vendor_id short, payment_type_id short, ratecode_id short, "
        "pu_location_id short, do_location_id short")
    dims = {
        "dim_vendor": spark.createDataFrame([(1,), (2,)], "vendor_id short"),
        "dim_payment": spark.createDataFrame([(1,), (1,)], "payment_type_id short"),
        "dim_ratecode": spark.createDataFrame([(1,), (None,)], "ratecode_id short"),
        "dim_zone": spark.createDataFrame([(1,), (2,)], "zone_id short"),
    }
    got = {r[0]: r[1] for r in integrity_violations(fact, dims).collect()}
    assert got == {"pk_fact_trip_id": 2, "pk_dim_zone": 0, "pk_dim_vendor": 0, "pk_dim_payment": 1,
                   "pk_dim_ratecode": 1, "fk_vendor": 1, "fk_payment": 1, "fk_ratecode": 0,
                   "fk_pu_zone": 1, "fk_do_zone": 0}
