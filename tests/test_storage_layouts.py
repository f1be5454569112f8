"""The same rows give the same results however they are stored: in one file or in parts, in any order."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tripstack.operators import sampling
from tripstack.plans import streams
from tripstack.sources.tables import TRIP_TABLES, table_path
from tripstack.sources.trips import ROW_KEY

FOLDER = tables("sf0.001")


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory):
    """A copy of the small tables whose trips are stored as three shuffled part files."""
    copy = tmp_path_factory.mktemp("parts")
    for name in ("zone_lookup", "fx_snapshots", "landed_files", "ingest_history"):
        shutil.copy(table_path(FOLDER, name), copy / f"{name}.parquet")
    for name in TRIP_TABLES:
        spark.read.parquet(table_path(FOLDER, name)).orderBy(F.rand(3)).repartition(3).write.parquet(str(copy / f"{name}.parquet"))
    return str(copy)


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_many_copies_of_one_row_are_chosen_by_position(spark, monkeypatch):
    monkeypatch.setattr(sampling, "EXACT_RANK_ROWS", 20)
    key = lambda content: F.struct(content.cast("long").alias("content"), F.xxhash64("id").alias("position"))
    copies = spark.range(900).select(F.lit("f").alias("g"), "id", key(F.lit(7)).alias(ROW_KEY))
    others = spark.range(900, 1000).select(F.lit("f").alias("g"), "id", key(F.col("id")).alias(ROW_KEY))
    for frac in (0.05, 0.5, 0.95):
        chosen = sampling.sample_per_group(copies.union(others), ROW_KEY, ["g"], frac=frac)
        assert chosen.count() == chosen.select("id").distinct().count() == frac * 1000


def test_stream_jobs_report_each_monthly_file_once_and_resume(spark, in_parts, tmp_path):
    out = str(tmp_path / "validation")
    first = streams.stream_file_validation(spark, in_parts, out, max_files=2).collect()
    again = streams.stream_file_validation(spark, in_parts, out).collect()
    assert first == again == streams.stream_file_validation(spark, FOLDER).collect()
    assert len(first) == len({r.source_file for r in first})


@pytest.mark.parametrize("job", [streams.trip_file_stream_ingest, streams.stream_revenue_by_pickup_month,
                                 streams.stream_hourly_pickups])
def test_other_stream_jobs_resume(spark, tmp_path, job):
    out = str(tmp_path / "out")
    assert job(spark, FOLDER, out).count() == job(spark, FOLDER, out).count() > 0
