"""Matching reversed trips with the trips they cancel.

A reversal repeats a trip with every amount negated. Trips have no id, and
copies of one trip may be reversed only in part, so rows are paired by their
ordinal: in the order of files, the k-th reversal of a trip cancels its k-th
original. Only counts per trip and file are compared, as ranges of ordinals.
A trip that has millions of copies costs one row per file.

Few trips are ever reversed. A table of bits, set at the hashes of reversed
trips, tells which rows can be part of a pair, and only these are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.schemas import PRICE_COLUMNS, RAW_TRIP_NAMES
from tripstack.sources.trips import SCAN_TRIPS_SQL

#: Columns that a reversal shares with its original, besides the amounts.
SAME_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                "RatecodeID", "PULocationID", "DOLocationID"]


#: The table of bits has at most so many words of 64 bits, however many reversals there are.
WORDS = 1 << 20


def with_trip(trips: DataFrame) -> DataFrame:
    """Add ``is_reversal`` and ``trip``, which is equal for a reversal and the originals it can cancel."""
    sign = F.when(F.col("total_amount") < 0, -1.0).otherwise(1.0)
    amounts = [(F.col(c) * sign + 0.0).alias(c) for c in PRICE_COLUMNS]
    return trips.withColumns({"is_reversal": F.col("total_amount") < 0, "trip": F.struct(*SAME_COLUMNS, *amounts)})


def _word(trip: str) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(trip), 6), F.lit(WORDS)).alias("word")


def _bit(trip: str) -> Column:
    return F.xxhash64(trip).bitwiseAND(F.lit(63)).cast("int")


def reversal_bits(reversals: DataFrame) -> DataFrame:
    """The words of the table that have a bit of one of the reversals' trips."""
    return reversals.groupBy(_word("trip")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit("trip"))).alias("bits"))


def with_candidates(sides: DataFrame, bits: DataFrame) -> DataFrame:
    """Add ``candidate``, which is true for all rows of reversed trips and for few others."""
    marked = sides.withColumn("word", _word("trip")).join(F.broadcast(bits), "word", "left")
    return marked.withColumn("candidate", F.coalesce(F.getbit("bits", _bit("trip")) == 1, F.lit(False))).drop("word", "bits")


def _ordinals(rows: DataFrame) -> DataFrame:
    """Per trip and file: the ordinals ``start`` up to, not including, ``end`` of its rows."""
    counts = rows.groupBy("trip", "source_file").agg(F.count("*").alias("n"))
    end = F.sum("n").over(Window.partitionBy("trip").orderBy("source_file"))
    return counts.select("trip", "source_file", (end - F.col("n")).alias("start"), end.alias("end"))


def reversal_matches(trips: DataFrame) -> DataFrame:
    """Per trip and file of reversals and of originals: the number of ``pairs``; ``original_file`` is NULL without one.

    One row per combination, however many copies there are.
    """
    sides = with_trip(trips)
    reversals = _ordinals(sides.where("total_amount < 0"))
    near = with_candidates(sides.where("total_amount > 0"), reversal_bits(sides.where("total_amount < 0"))).where("candidate")
    originals = _ordinals(near.join(reversals.select("trip").distinct(), "trip", "left_semi"))
    files = originals.groupBy("trip").agg(
        F.collect_list(F.struct("source_file", "start", "end")).alias("files"), F.max("end").alias("originals"))
    shared = lambda o: F.least(o.end, F.col("end")) - F.greatest(o.start, F.col("start"))
    found = F.transform("files", lambda o: F.struct(o.source_file.alias("original_file"), shared(o).alias("pairs")))
    alone = F.struct(F.lit(None).cast("string").alias("original_file"),
                     (F.col("end") - F.greatest(F.coalesce("originals", F.lit(0)), F.col("start"))).alias("pairs"))
    return (reversals.join(files, "trip", "left")
            .select("trip", "source_file", F.inline(F.concat(F.coalesce(found, F.array().cast(
                "array<struct<original_file:string,pairs:bigint>>")), F.array(alone))))
            .where("pairs > 0"))


def reversal_pairs(matches: DataFrame) -> DataFrame:
    """One row per reversal, with the file of the trip it cancels, or NULL."""
    each = matches.select("*", F.explode(F.sequence(F.lit(1), F.col("pairs"))))
    return each.select("source_file", "trip.VendorID", "trip.tpep_pickup_datetime", "trip.PULocationID", "trip.DOLocationID",
                       (-F.col("trip.total_amount")).alias("total_amount"), "original_file")


def without_cancelled(trips: DataFrame, matches: DataFrame) -> DataFrame:
    """All trips except both rows of every pair.

    Of rows that differ only in payment type or the stored flag, those that
    sort first go.
    """
    pairs = matches.where("original_file IS NOT NULL")
    gone = pairs.select("trip", F.lit(True).alias("is_reversal"), "source_file", "pairs").unionAll(
        pairs.select("trip", F.lit(False), "original_file", "pairs"))
    gone = gone.groupBy("trip", "is_reversal", "source_file").agg(F.sum("pairs").alias("gone"))
    sides = with_candidates(with_trip(trips), reversal_bits(gone))
    marked = sides.where("candidate").join(gone, ["trip", "is_reversal", "source_file"], "left")
    alike = marked.where("gone IS NOT NULL").groupBy("trip", "is_reversal", "gone", *trips.columns).agg(F.count("*").alias("n"))
    place = Window.partitionBy("trip", "is_reversal", "source_file").orderBy("payment_type", "store_and_fwd_flag", *RAW_TRIP_NAMES)
    left = F.least(F.col("n"), F.greatest(F.sum("n").over(place) - F.col("gone"), F.lit(0)))
    rest = alike.withColumn("left", left).where("left > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("left"))))
    kept = sides.where("NOT candidate").select(trips.columns).unionAll(marked.where("gone IS NULL").select(trips.columns))
    return kept.unionAll(rest.select(trips.columns))


def _pairs_sql() -> str:
    same = ", ".join(SAME_COLUMNS)
    order = f"row_number() OVER (PARTITION BY {same}, {{}} ORDER BY source_file) AS k"
    negated = ", ".join(f"-{c} AS {c}" for c in PRICE_COLUMNS)
    match = " AND ".join(f"r.{c} IS NOT DISTINCT FROM o.{c}" for c in [*SAME_COLUMNS, *PRICE_COLUMNS, "k"])
    order = order.format(", ".join(PRICE_COLUMNS))
    return (f"WITH trips AS ({SCAN_TRIPS_SQL}), "
            f"r AS (SELECT *, {order} FROM (SELECT source_file, {same}, {negated} FROM trips WHERE total_amount < 0)), "
            f"o AS (SELECT *, {order} FROM trips WHERE total_amount > 0) "
            "SELECT r.source_file, r.VendorID, r.tpep_pickup_datetime, r.PULocationID, r.DOLocationID, "
            f"-r.total_amount AS total_amount, o.source_file AS original_file FROM r LEFT JOIN o ON {match}")


# DuckDB statement of the reversals with their originals' files.
REVERSAL_PAIRS_SQL = _pairs_sql()
