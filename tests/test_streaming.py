"""File-stream jobs: a stop and restart on one checkpoint loses and repeats nothing."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tripstack.sources.tables import table_path
from tripstack.streaming import trip_stream as ts


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """A landing folder with one Parquet file per monthly file, in two arrival waves."""
    root = tmp_path_factory.mktemp("landing")
    folder = tables("sf0.01")
    waves = {}
    for name in ("trip_records", "trip_records_v2"):
        df = spark.read.parquet(table_path(folder, name))
        files = sorted(r[0] for r in df.select("source_file").distinct().collect())
        for i, f in enumerate(files):
            out = root / f"wave{i % 2}" / f"{name}__{f}"
            df.where(F.col("source_file") == f).coalesce(1).write.parquet(str(out))
            waves.setdefault(i % 2, []).append((name, out))
    return root, waves


def _deliver(landing_root, waves, upto):
    """Move files of waves <= upto into the watched folder (as links)."""
    watched = landing_root / "watched"
    watched.mkdir(exist_ok=True)
    for wave in range(upto + 1):
        for name, out in waves[wave]:
            for part in os.listdir(out):
                if part.endswith(".parquet"):
                    target = watched / f"{name}__{out.name}__{part}"
                    if not target.exists():
                        os.symlink(out / part, target)
    return watched


def _layouts(folder):
    return [ts.Layout("trip_records__*.parquet", table_path(folder, "trip_records")),
            ts.Layout("trip_records_v2__*.parquet", table_path(folder, "trip_records_v2"))]


def test_raw_intake_restarts_without_loss_or_duplicates(spark, landing, tmp_path):
    root, waves = landing
    folder = tables("sf0.01")
    out, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    watched = _deliver(root, waves, 0)
    ts.ingest_raw(ts.trip_stream(spark, str(watched), _layouts(folder), 3), out, ckpt)
    first = spark.read.parquet(out).count()
    watched = _deliver(root, waves, 1)
    ts.ingest_raw(ts.trip_stream(spark, str(watched), _layouts(folder), 3), out, ckpt)
    ts.ingest_raw(ts.trip_stream(spark, str(watched), _layouts(folder), 3), out, ckpt)  # nothing new
    stored = spark.read.parquet(out).drop("period")
    expected = spark.read.parquet(table_path(folder, "trip_records")).count() + \
        spark.read.parquet(table_path(folder, "trip_records_v2")).count()
    assert 0 < first < expected
    assert stored.count() == expected


def test_month_revenue_updates_after_late_files(spark, landing, tmp_path):
    from tripstack.plans import inputs
    from tripstack.operators.clean import clean_trips
    root, waves = landing
    folder = tables("sf0.01")
    out, ckpt = str(tmp_path / "rev"), str(tmp_path / "ckpt")
    watched = _deliver(root, waves, 1)
    ts.revenue_by_pickup_month(ts.trip_stream(spark, str(watched), _layouts(folder), 5), out, ckpt)
    ts.revenue_by_pickup_month(ts.trip_stream(spark, str(watched), _layouts(folder), 5), out, ckpt)
    got = {(r["year"], r["month"]): (r["trips"], r["revenue"]) for r in ts.stream_revenue_result(spark, out).collect()}
    batch = clean_trips(inputs.trips(spark, folder)).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("t"), F.sum(F.col("fare_amount").cast("decimal(18,2)")).alias("r"))
    expected = {(r["year"], r["month"]): (r["t"], r["r"]) for r in batch.collect()}
    assert got == expected
    assert spark.read.parquet(out).select("batch_id").distinct().count() > 1


def test_file_validation_reports_each_file_once(spark, landing, tmp_path):
    root, waves = landing
    folder = tables("sf0.01")
    out, ckpt = str(tmp_path / "val"), str(tmp_path / "ckpt")
    watched = _deliver(root, waves, 1)
    for _ in range(2):
        ts.file_validation(ts.trip_stream(spark, str(watched), _layouts(folder), 4), out, ckpt)
    res = ts.file_validation_result(spark, out)
    assert res.count() == res.select("source_file").distinct().count() == 34


def test_tables_stored_as_folders_stream_too(spark, tmp_path):
    from tripstack.plans.streams import table_layouts
    folder = tables("sf0.001")
    copy = tmp_path / "tables"
    for name in ("trip_records", "trip_records_v2"):
        spark.read.parquet(table_path(folder, name)).repartition(3).write.parquet(str(copy / f"{name}.parquet"))
    layouts = table_layouts(spark, str(copy))
    assert all(layout.folder.endswith(".parquet") for layout in layouts)
    out, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    ts.ingest_raw(ts.trip_stream(spark, None, layouts, 2), out, ckpt)
    expected = sum(spark.read.parquet(table_path(folder, n)).count() for n in ("trip_records", "trip_records_v2"))
    assert spark.read.parquet(out).count() == expected
