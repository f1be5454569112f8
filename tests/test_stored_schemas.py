"""Stored tables come back with their declared types, also when they hold no rows."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tripstack.plans import fact_layout, streams, trip_studies
from tripstack.schemas import FACT_SCHEMA

FOLDER = tables("sf0.001")
TYPES = [(f.name, f.dataType) for f in FACT_SCHEMA]


@pytest.fixture(scope="module")
def no_trips(spark, tmp_path_factory):
    """The tables with no trips in them."""
    out = str(tmp_path_factory.mktemp("empty"))
    for name in ("trip_records", "trip_records_v2", "zone_lookup"):
        rows = spark.read.parquet(f"{FOLDER}/{name}.parquet")
        (rows if name == "zone_lookup" else rows.where(F.lit(False))).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [streams.trip_file_stream_ingest, trip_studies.reversal_pairs, trip_studies.trips_in_progress,
                                 trip_studies.monthly_sketches])
def test_jobs_without_trips(spark, no_trips, job):
    found = job(spark, no_trips)
    assert found.count() == 0 and found.dtypes == job(spark, FOLDER).dtypes


def test_layout_without_trips(spark, no_trips):
    costs = fact_layout.fact_layout(spark, no_trips).collect()
    assert len(costs) == 6 and {tuple(r)[1:] for r in costs} == {(0, 0, None, None)}
