"""A landing folder with files of both layouts scans into one conformed table."""

from pyspark.sql import functions as F

from tests.conftest import tables
from tripstack.plans import inputs
from tripstack.sources.tables import table_path
from tripstack.sources.trips import scan_trip_folder


def test_mixed_layouts_in_one_folder(spark, tmp_path):
    folder = tables("sf0.001")
    landing = tmp_path / "raw"
    for name in ("trip_records", "trip_records_v2"):
        df = spark.read.parquet(table_path(folder, name))
        files = sorted(r[0] for r in df.select("source_file").distinct().collect())[:4]
        for f in files:
            year = f[11:15]
            df.where(F.col("source_file") == f).coalesce(1).write.parquet(str(landing / year / f))
    (landing / "_SUCCESS").write_text("")
    scanned = scan_trip_folder(spark, str(landing))
    expected = inputs.trips(spark, folder).where(F.col("source_file").isin(
        [r[0] for r in scanned.select("source_file").distinct().collect()]))
    assert scanned.schema == expected.schema
    assert scanned.exceptAll(expected).count() == 0 and expected.exceptAll(scanned).count() == 0
    assert scanned.select("source_file").distinct().count() == 8


def test_text_layout_conforms_with_nulls_for_bad_values(spark):
    """A made-up text layout: lower-case names, one unparseable timestamp."""
    from tripstack.sources.trips import conform_trip_columns
    raw = spark.createDataFrame(
        [("1", "2023-03-06 08:00:00", "2023-03-06 08:12:30", "16.0", "taxi_trips_2023-03.parquet"),
         ("2", "not a time", "2023-03-06 08:12:30", "NaN", "taxi_trips_2023-03.parquet")],
        "vendorid string, TPEP_PICKUP_DATETIME string, tpep_dropoff_datetime string, fare_amount string, "
        "source_file string")
    rows = conform_trip_columns(raw).orderBy("VendorID").collect()
    assert rows[0]["VendorID"] == 1 and rows[0]["fare_amount"] == 16.0
    assert rows[0]["tpep_pickup_datetime"].hour == 8 and rows[0]["source_month"] == 3
    assert rows[1]["tpep_pickup_datetime"] is None and rows[1]["fare_amount"] is None
    assert rows[1]["passenger_count"] is None
