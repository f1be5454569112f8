"""Reversals, trips under way and monthly summaries, against plain loops over made-up trips."""

import datetime as dt
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.trip_rows import BASE, frame, trip
from tripstack.operators.in_progress import trips_in_progress
from tripstack.operators.month_summaries import month_summaries, summarize_spans
from tripstack.operators.reversals import (
    reversal_bits, reversal_matches, reversal_pairs, with_candidates, with_trip, without_cancelled)
from tripstack.plans import inputs
from tripstack.schemas import PRICE_COLUMNS, RAW_TRIP_NAMES

FILES = [f"taxi_trips_2023-0{i}.parquet" for i in range(1, 5)]


def negated(row):
    return {**row, **{c: None if row[c] is None else -row[c] for c in PRICE_COLUMNS}}


def paired_one_by_one(rows):
    """(file of the reversal, vendor, total, file of the original), and the trips left, by what identifies them."""
    trip_of = lambda r, sign: tuple(r[c] if c not in PRICE_COLUMNS else r[c] and sign * r[c] for c in RAW_TRIP_NAMES
                                    if c not in ("payment_type", "store_and_fwd_flag"))
    left = Counter((trip_of(r, 1), r["source_file"]) for r in rows)
    originals = {}
    for r in sorted(rows, key=lambda r: r["source_file"]):
        if r["total_amount"] > 0:
            originals.setdefault(trip_of(r, 1), []).append(r["source_file"])
    found = Counter()
    for r in sorted(rows, key=lambda r: r["source_file"]):
        if r["total_amount"] < 0:
            free = originals.get(trip_of(r, -1), [])
            original = free.pop(0) if free else None
            found[r["source_file"], r["VendorID"], r["total_amount"], original] += 1
            if original:
                left[trip_of(r, 1), r["source_file"]] -= 1
                left[trip_of(r, -1), original] -= 1
    return found, +left


def test_no_trip_is_cancelled_twice(spark):
    chooser, rows = random.Random(3), []
    for vendor in range(40):
        row = {**BASE, "VendorID": vendor, "airport_fee": chooser.choice([None, 0.0, 1.25]), "tolls_amount": chooser.choice([0.0, 6.5])}
        for side in (row, negated(row)):
            for _ in range(chooser.randint(0, 5)):
                rows.append({**side, "source_file": chooser.choice(FILES), "payment_type": chooser.choice([1, 2, None]), "case": ""})
    rows += [{**negated(BASE), "source_file": FILES[0], "case": "", "tip_amount": 9.0}, {**BASE, "total_amount": 0.0, "source_file": FILES[0], "case": ""}]
    trips = frame(spark, rows).drop("case").repartition(5)
    matches = reversal_matches(trips).cache()
    want, left = paired_one_by_one(rows)
    found = Counter((r.source_file, r.VendorID, r.total_amount, r.original_file) for r in reversal_pairs(matches).collect())
    assert found == want
    kept = without_cancelled(trips, matches).collect()
    trip_of = lambda r: tuple(r[c] for c in RAW_TRIP_NAMES if c not in ("payment_type", "store_and_fwd_flag"))
    assert Counter((trip_of(r), r.source_file) for r in kept) == left
    assert reversal_matches(trips.limit(0)).count() == 0


def test_many_copies_of_one_trip_are_paired_by_counts(spark):
    """20,000 copies (made up) are two rows for the pairing."""
    copies = spark.range(10_000).drop("id")
    original = frame(spark, [trip("", FILES[1])]).drop("case").crossJoin(copies)
    reversal = frame(spark, [{**negated(BASE), "source_file": FILES[2], "case": ""}]).drop("case").crossJoin(copies.limit(9_000))
    matches = reversal_matches(original.unionAll(reversal))
    assert [(r.source_file, r.original_file, r.pairs) for r in matches.collect()] == [(FILES[2], FILES[1], 9_000)]
    assert without_cancelled(original.unionAll(reversal), matches).count() == 1_000


def test_only_rows_of_reversed_trips_are_shuffled(spark):
    """Zero has two signs, which match."""
    base = {**BASE, "case": "", "source_file": FILES[0]}
    trips = frame(spark, [{**base, "trip_distance": -0.0}, {**negated(base), "trip_distance": 0.0},
                          *({**base, "total_amount": 20.0 + i} for i in range(500))]).drop("case")
    sides = with_trip(trips)
    found = with_candidates(sides, reversal_bits(sides.where("is_reversal")))
    assert found.count() == 502 and found.where("candidate").count() == 2
    assert without_cancelled(trips, reversal_matches(trips)).count() == 500


def test_most_trips_at_once_with_a_busy_zone(spark):
    chooser, start, rows = random.Random(4), dt.datetime(2023, 5, 1), []
    for _ in range(900):
        begin = start + dt.timedelta(seconds=60 * chooser.randint(0, 3 * 1440))
        rows.append((chooser.choice([161, 161, chooser.randint(1, 5)]), begin, begin + dt.timedelta(minutes=chooser.choice([1, 30, 299]))))
    rows += [(9, dt.datetime(2023, 5, 1, 23, 50), dt.datetime(2023, 5, 2, 0, 10)), (9, dt.datetime(2023, 5, 2, 0, 5), dt.datetime(2023, 5, 2, 0, 20)),
             (8, dt.datetime(2023, 5, 1, 23), dt.datetime(2023, 5, 2)), (8, dt.datetime(2023, 5, 1, 22), dt.datetime(2023, 5, 1, 23)), (7, start, start)]
    want = {}
    for zone, own in groupby(sorted(rows), key=lambda r: r[0]):
        own = list(own)
        for day in (start + dt.timedelta(days=i) for i in range(5)):
            instants = {max(s, day) for _, s, e in own if s < day + dt.timedelta(days=1) and e > day and s < e}
            load = [(-sum(s <= at < e for _, s, e in own), at) for at in instants]
            if load:
                want[zone, day.date()] = -min(load)[0], min(load)[1]
    trips = spark.createDataFrame(rows, "PULocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    found = {(r.PULocationID, r.day): (r.peak_trips, r.peak_start) for r in trips_in_progress(trips).collect()}
    assert found == want
    assert found[9, dt.date(2023, 5, 1)] == (1, dt.datetime(2023, 5, 1, 23, 50)) and (8, dt.date(2023, 5, 2)) not in found


@pytest.mark.parametrize("spans", [[("2022-01", "2024-12"), ("2022-11", "2023-02"), ("2023-05", "2023-05"), ("2019-01", "2019-12")]])
def test_summaries_of_months_answer_any_span(spark, spans):
    clean = inputs.clean(spark, tables()).select("month_year", "tip_amount", "PULocationID", "DOLocationID").cache()
    rows = clean.collect()
    found = summarize_spans(month_summaries(clean), spans).collect()
    assert len(found) == 3
    for r in found:
        inside = [x for x in rows if r.first_month <= x.month_year <= r.last_month]
        tips, routes = sorted(x.tip_amount for x in inside), len({(x.PULocationID, x.DOLocationID) for x in inside})
        n = len(tips)
        assert r.trips == n and abs(r.routes - routes) <= 0.05 * routes
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert tips[max(1, int((q - 0.01) * n)) - 1] <= value <= tips[min(n, -int(-(q + 0.01) * n // 1)) - 1]
    empty = month_summaries(clean.where(F.lit(False)))
    assert summarize_spans(empty, spans).count() == 0
