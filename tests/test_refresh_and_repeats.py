"""Incremental refresh of the dashboard view, and repeated records in the stream of files."""

import datetime as dt
import os
from collections import Counter

import pytest

from tests.conftest import tables
from tests.trip_rows import frame, trip
from tripstack.plans import streams
from tripstack.plans.dashboard_refresh import dashboard_view_refresh
from tripstack.schemas import RAW_TRIP_NAMES
from tripstack.streaming import repeats

FOLDER = tables("sf0.001")


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.fixture()
def deliveries(spark, tmp_path):
    """Made-up monthly files with repeats within a file, across files, and with NULLs and negative zeros."""
    march, april = "taxi_trips_2023-03.parquet", "taxi_trips_2023-04.parquet"
    waves = [
        [trip("a", april), trip("b", april, tip_amount=0.0), trip("c", april, tpep_pickup_datetime=None), *[trip("d", april, extra=9.0)] * 3],
        [trip("a", march), trip("a", march), trip("b", march, tip_amount=-0.0), trip("c", march, tpep_pickup_datetime=None),
         trip("e", march, passenger_count=None), trip("f", march, store_and_fwd_flag="n")],
        [trip("a", april), trip("e", march, passenger_count=float("nan"))]]
    return [frame(spark, wave).select(*RAW_TRIP_NAMES, "source_file") for wave in waves]


def _deliver(wave, folder, number):
    wave.coalesce(1).write.mode("append").parquet(f"{folder}/trip_records.parquet")
    if number == 0:
        wave.limit(0).coalesce(1).write.parquet(f"{folder}/trip_records_v2.parquet")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_repeats_are_set_aside_in_any_order(spark, deliveries, tmp_path, order):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for number, wave in enumerate(order):
        _deliver(deliveries[wave], folder, number)
        result = streams.stream_repeated_trips(spark, folder, out, max_files=1)
    found = Counter((r.copies, r.files) for r in result.collect())
    assert found == Counter([(4, 2), (2, 2), (2, 2), (3, 1), (2, 1)])
    kept, aside = (repeats.stored_trips(spark, f"{out}/out", part) for part in (repeats.KEPT, repeats.REPEATED))
    assert (kept.count(), aside.count()) == (6, 8)
    assert kept.select(*RAW_TRIP_NAMES).distinct().count() == 6


def test_forgotten_records_count_as_new(spark, deliveries, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for number in (0, 1):
        _deliver(deliveries[number], folder, number)
        result = streams.stream_repeated_trips(spark, folder, out, remember=dt.timedelta(0))
    assert sorted(r.copies for r in result.collect()) == [2, 3]


def test_many_copies_of_one_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "COPIES_PER_BLOCK", 7)
    folder = str(tmp_path / "tables")
    _deliver(frame(spark, [trip("hot")] * 50).select(*RAW_TRIP_NAMES, "source_file"), folder, 0)
    assert [(r.copies, r.files) for r in streams.stream_repeated_trips(spark, folder, str(tmp_path / "out")).collect()] == [(50, 1)]
