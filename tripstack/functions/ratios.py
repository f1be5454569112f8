"""Per-trip ratios derived during cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstack.functions.numeric import col_, np_round


def tip_pct(tip: str | Column = "tip_amount", fare: str | Column = "fare_amount") -> Column:
    """tip / fare * 100 to 2 places (half even) when fare > 0, else 0."""
    tip, fare = col_(tip), col_(fare)
    return F.when(fare > 0, np_round(tip / fare * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def price_per_mile(fare: str | Column = "fare_amount",
                   distance: str | Column = "trip_distance") -> Column:
    """fare / distance to 4 places (half even) when distance > 0, else 0."""
    fare, distance = col_(fare), col_(distance)
    return F.when(distance > 0, np_round(fare / distance, 4)).otherwise(F.lit(0.0))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi], leaving NULL as NULL (unlike least/greatest)."""
    c = col_(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
