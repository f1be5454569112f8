"""Scan monthly trip files of every layout into one canonical table.

Layouts drift: a later layout stores ``VendorID`` as int, passenger and
rate-code counts as long, and spells the airport fee ``Airport_fee``. Each
input is read on its own, its columns are matched to the canonical list
without regard to case and cast to the canonical type, and the inputs are
then unioned by name. Reading the layouts separately avoids the schema
merge that fails on int/double conflicts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripstack.functions.calendar import period_of_file
from tripstack.functions.numeric import nan_to_null
from tripstack.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_NAMES

ROW_KEY = "_row_key"


def trip_column_map(columns: Iterable[str]) -> dict[str, str]:
    """Canonical trip column name -> the name used in a given layout."""
    by_lower = {c.lower(): c for c in columns}
    return {name: by_lower[name.lower()] for name in RAW_TRIP_NAMES if name.lower() in by_lower}


def conform_trip_columns(df: DataFrame, file_name: Column | None = None) -> DataFrame:
    """Project one layout onto the canonical trip columns.

    Missing columns become NULL; NaN becomes NULL in every double column;
    values that do not convert (for example unparseable timestamp text in a
    text layout) become NULL instead of failing the scan.
    ``source_file`` is kept when the layout has it, otherwise taken from
    ``file_name``. ``source_year`` and ``source_month`` come from the file
    name, never from the pickup time.
    """
    mapping = trip_column_map(df.columns)
    cols: list[Column] = []
    for name, dtype in RAW_TRIP_COLUMNS:
        if name in mapping:
            c = F.col(f"`{mapping[name]}`").try_cast(dtype)
            if isinstance(dtype, T.DoubleType):
                c = nan_to_null(c)
        else:
            c = F.lit(None).cast(dtype)
        cols.append(c.alias(name))
    lower = {c.lower(): c for c in df.columns}
    if "source_file" in lower:
        source = F.col(lower["source_file"]).cast("string")
    elif file_name is not None:
        source = file_name
    else:
        source = F.lit(None).cast("string")
    cols.append(source.alias("source_file"))
    out = df.select(*cols, *[F.col(c) for c in df.columns if c == ROW_KEY])
    period = period_of_file("source_file")
    return out.withColumns(period)


def read_trip_layout(spark: SparkSession, path: str, with_row_key: bool = False) -> DataFrame:
    """Read one layout's files and conform them.

    With ``with_row_key`` each row carries an identity for sampling; see
    ``with_identity``.
    """
    raw = spark.read.parquet(path)
    return _conform_file(raw, with_row_key)


def _conform_file(raw: DataFrame, with_row_key: bool) -> DataFrame:
    if not with_row_key:
        return conform_trip_columns(raw, F.col("_metadata.file_name"))
    position = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return with_identity(conform_trip_columns(raw.withColumn(ROW_KEY, position), F.col("_metadata.file_name")))


def with_identity(trips: DataFrame) -> DataFrame:
    """``ROW_KEY`` as a struct of ``content``, a hash of all trip columns, and ``position``.

    Samples keyed on the content are the same however the rows are stored.
    The position, a hash of where a row lies, only tells equal rows apart.
    """
    content = F.xxhash64("source_file", *RAW_TRIP_NAMES)
    return trips.withColumn(ROW_KEY, F.struct(content.alias("content"), F.col(ROW_KEY).alias("position")))


def scan_trips(spark: SparkSession, paths: Iterable[str], with_row_key: bool = False) -> DataFrame:
    """All rows of all given trip inputs in the canonical schema.

    Inputs that do not exist are skipped; if none exists the scan fails.
    Repeated rows and out-of-range values are kept.
    """
    frames = []
    missing = []
    for path in paths:
        try:
            frames.append(read_trip_layout(spark, path, with_row_key))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(path)
                continue
            raise
    if not frames:
        raise FileNotFoundError(f"no trip files found at {missing}")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def scan_trip_folder(spark: SparkSession, folder: str, with_row_key: bool = False) -> DataFrame:
    """All monthly trip files under ``folder``, whatever their layouts.

    Files are grouped by their Parquet footer schema (names and types), each
    group is read with its own schema in one scan, conformed by name (case
    ignored) and type, and the groups are unioned. Empty files and folder
    noise (hidden files, markers) are skipped; a file whose footer cannot be
    read fails the scan with its path.
    """
    from tripstack.sources.files import list_files
    paths = list_files(spark, folder)
    if not paths:
        raise FileNotFoundError(f"no trip files found under {folder}")
    groups: dict[str, list[str]] = {}
    for path in paths:
        try:
            schema = spark.read.parquet(path).schema
        except AnalysisException as exc:
            raise ValueError(f"unreadable trip file {path}: {exc}") from exc
        groups.setdefault(schema.json(), []).append(path)
    frames = []
    for members in groups.values():
        frames.append(_conform_file(spark.read.parquet(*members), with_row_key))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _scan_select_sql(table: str) -> str:
    cols = []
    for name, dtype in RAW_TRIP_COLUMNS:
        if isinstance(dtype, T.DoubleType):
            cols.append(f"CASE WHEN isnan(CAST({name} AS DOUBLE)) THEN NULL "
                        f"ELSE CAST({name} AS DOUBLE) END AS {name}")
        elif isinstance(dtype, T.LongType):
            cols.append(f"CAST({name} AS BIGINT) AS {name}")
        else:
            cols.append(name)
    cols.append("source_file")
    cols.append(r"CAST(NULLIF(regexp_extract(source_file, '(\d{4})-(\d{2})', 1), '') AS INTEGER) AS source_year")
    cols.append(r"CAST(NULLIF(regexp_extract(source_file, '(\d{4})-(\d{2})', 2), '') AS INTEGER) AS source_month")
    return "SELECT " + ", ".join(cols) + f" FROM {table}"


# DuckDB view of all trips in the canonical schema (column names resolve
# without regard to case there, so Airport_fee reads as airport_fee).
SCAN_TRIPS_SQL = (_scan_select_sql("trip_records") + " UNION ALL "
                  + _scan_select_sql("trip_records_v2"))
