"""Calendar fields and trip duration from wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstack.functions.numeric import col_

# Spanish weekday names the warehouse reports use, Monday (0) to Sunday (6).
WEEKDAY_NAMES_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def calendar_fields(pickup: str | Column) -> dict[str, Column]:
    """hour, dayofweek (Monday 0), day_name, month, year, month_year."""
    ts = col_(pickup)
    return {
        "hour": F.hour(ts),
        "dayofweek": F.weekday(ts),
        "day_name": F.date_format(ts, "EEEE"),
        "month": F.month(ts),
        "year": F.year(ts),
        "month_year": F.date_format(ts, "yyyy-MM"),
    }


def duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Signed, fractional minutes between two wall-clock timestamps.

    Subtracting wall-clock (NTZ) timestamps gives a day-time interval that
    does not depend on the session time zone (a difference taken through
    instants would gain or lose an hour across a daylight-saving change).
    The interval's fields are summed to microseconds.
    """
    iv = col_(dropoff) - col_(pickup)
    micros = (F.extract(F.lit("DAY"), iv).cast("long") * F.lit(86_400_000_000)
              + F.extract(F.lit("HOUR"), iv).cast("long") * F.lit(3_600_000_000)
              + F.extract(F.lit("MINUTE"), iv).cast("long") * F.lit(60_000_000)
              + (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long"))
    return micros / F.lit(60_000_000.0)


def weekday_name_es(day_of_week: str | Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_ES])
    return F.try_element_at(names, col_(day_of_week).cast("int") + 1)


def period_of_file(source_file: str | Column) -> dict[str, Column]:
    """Year and month stated in a monthly file name such as name_YYYY-MM.parquet."""
    sf = col_(source_file)
    year = F.regexp_extract(sf, r"(\d{4})-(\d{2})", 1)
    month = F.regexp_extract(sf, r"(\d{4})-(\d{2})", 2)
    return {
        "source_year": F.when(year != "", year.cast("int")),
        "source_month": F.when(month != "", month.cast("int")),
    }
