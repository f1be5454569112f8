"""How far a monthly file's values have moved from those of the file before.

The measure is the greatest gap between the two files' cumulative shares
(the Kolmogorov-Smirnov distance). Equal values are counted before they are
ordered, so a task orders a column's different values, not its trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.schemas import PRICE_COLUMNS
from tripstack.sources.trips import SCAN_TRIPS_SQL

DRIFT_COLUMNS = ["trip_distance", *PRICE_COLUMNS]


def value_drift(trips: DataFrame) -> DataFrame:
    """Per source_file and column: previous_file, value_count and max_gap.

    The previous file is the latest earlier one present. The gap is NULL
    where either file has no values.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DRIFT_COLUMNS))
    counts = trips.select("source_file", F.inline(values)).groupBy("source_file", "column_name", "value").agg(F.count("*").alias("n"))
    totals = counts.groupBy("source_file", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("value_count"))
    by_column = Window.partitionBy("column_name").orderBy("source_file")
    files = totals.select("*", F.lag("source_file").over(by_column).alias("previous_file"),
                          F.lag("value_count").over(by_column).alias("previous_count"),
                          F.lead("source_file").over(by_column).alias("next_file"))
    present = counts.where("value IS NOT NULL").join(F.broadcast(files.select("source_file", "column_name", "next_file")), ["source_file", "column_name"])
    side = lambda file, own, previous: F.struct(
        F.col(file).alias("source_file"), own.cast("long").alias("own"), previous.cast("long").alias("previous"))
    sides = present.select("column_name", "value", F.inline(F.array(
        side("source_file", F.col("n"), F.lit(0)), side("next_file", F.lit(0), F.col("n"))))).where("source_file IS NOT NULL")
    up_to = Window.partitionBy("source_file", "column_name").orderBy("value")
    steps = (sides.groupBy("source_file", "column_name", "value").agg(F.sum("own").alias("own"), F.sum("previous").alias("previous"))
             .select("source_file", "column_name", F.sum("own").over(up_to).alias("own"), F.sum("previous").over(up_to).alias("previous")))
    share = F.try_divide("own", "value_count") - F.try_divide("previous", "previous_count")
    gaps = (steps.join(F.broadcast(files), ["source_file", "column_name"])
            .groupBy("source_file", "column_name").agg(F.max(F.abs(share)).alias("max_gap")))
    return files.join(gaps, ["source_file", "column_name"], "left").select("source_file", "column_name", "previous_file", "value_count", "max_gap")


def _drift_sql() -> str:
    values = " UNION ALL ".join(f"SELECT source_file, '{c}' AS column_name, {c} AS v FROM trips" for c in DRIFT_COLUMNS)
    return f"""
WITH trips AS ({SCAN_TRIPS_SQL}), vals AS ({values}),
files AS (SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS previous_file FROM (SELECT DISTINCT source_file FROM trips)),
counted AS (SELECT source_file, column_name, count(v) AS value_count FROM vals GROUP BY ALL),
both_files AS (
    SELECT f.source_file, column_name, v, 1 AS own FROM files f JOIN vals USING (source_file) WHERE v IS NOT NULL
    UNION ALL
    SELECT f.source_file, column_name, v, 0 FROM files f JOIN vals o ON o.source_file = f.previous_file WHERE v IS NOT NULL),
steps AS (SELECT DISTINCT source_file, column_name, v, sum(own) OVER w AS own, sum(1 - own) OVER w AS previous
    FROM both_files WINDOW w AS (PARTITION BY source_file, column_name ORDER BY v)),
gaps AS (SELECT s.source_file, s.column_name,
        max(abs(s.own / CAST(nullif(c.value_count, 0) AS DOUBLE) - s.previous / CAST(nullif(p.value_count, 0) AS DOUBLE))) AS max_gap
    FROM steps s JOIN files f USING (source_file) JOIN counted c USING (source_file, column_name)
    LEFT JOIN counted p ON p.source_file = f.previous_file AND p.column_name = s.column_name GROUP BY ALL)
SELECT c.source_file, c.column_name, f.previous_file, CAST(c.value_count AS BIGINT) AS value_count, g.max_gap
FROM counted c JOIN files f USING (source_file) LEFT JOIN gaps g USING (source_file, column_name)"""


# DuckDB statement of the same table.
MONTHLY_VALUE_DRIFT_SQL = _drift_sql()
