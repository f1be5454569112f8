"""Exact-size reproducible sampling and splitting.

Each row gets a pseudo-random 63-bit key: a hash of a seed, a salt naming
the use, and the row's content. A sample of k rows per group is the k rows
with the smallest keys, so it does not depend on how the rows are stored or
partitioned, and differently salted uses (a sample and a later split) are
independent. Equal rows share a key and are interchangeable.

Finding the k smallest keys never gathers a group into one task. A radix
select narrows each group's threshold: one aggregation counts rows per
(group, top key bits), a window over those counts (at most 65,536 rows per
group) finds the bucket holding the k-th key, and the next pass looks only
inside that bucket. Once the boundary buckets hold few rows, only those
rows are ranked exactly. Rows below a group's boundary bucket are taken
without ranking. If one key alone holds too many rows, these are copies of
one row, and the same narrowing chooses among them by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstack.session import checkpointed

LONG_MAX = (1 << 63) - 1
BUCKET_BITS = 16
# Boundary-bucket size per group below which rows are ranked exactly.
EXACT_RANK_ROWS = 1_000_000
# Groups beyond which the per-group threshold table is joined, not broadcast.
BROADCAST_GROUPS = 1_000_000


def sample_key(row_key: str | Column, seed: int, salt: str) -> Column:
    """Non-negative 63-bit pseudo-random key of a row for one seeded use."""
    rk = F.col(row_key) if isinstance(row_key, str) else row_key
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), rk).bitwiseAND(F.lit(LONG_MAX))


def _keyed(df: DataFrame, row_key: str, seed: int, salt: str) -> tuple[DataFrame, str | None]:
    """``df`` with its sampling key ``_skey``, and the name of what tells rows of equal content apart."""
    if not isinstance(df.schema[row_key].dataType, StructType):
        return df.withColumn("_skey", sample_key(row_key, seed, salt)), None
    return df.withColumn("_skey", sample_key(F.col(row_key)["content"], seed, salt)), f"{row_key}.position"


def _k_exact_round(frac: float) -> Callable[[Column], Column]:
    """k = round(frac * n), half to even, in exact decimal arithmetic."""
    f = F.lit(Decimal(repr(frac))).cast("decimal(20,10)")
    return lambda n: F.bround(f * n.cast("decimal(28,0)"), 0).cast("long")


def _k_exact_ceil(frac: float) -> Callable[[Column], Column]:
    """k = ceil(frac * n) in exact decimal arithmetic."""
    f = F.lit(Decimal(repr(frac))).cast("decimal(20,10)")
    return lambda n: F.ceil(f * n.cast("decimal(28,0)")).cast("long")


def _k_at_most(limit: int) -> Callable[[Column], Column]:
    return lambda n: F.least(n, F.lit(int(limit))).cast("long")


def flag_smallest(df: DataFrame, key: str, k_of_n: Callable[[Column], Column],
                  groups: Sequence[str] = (), tiebreak: Sequence[str] = (),
                  flag: str = "selected", position: str | None = None) -> DataFrame:
    """Add boolean ``flag``: the row is among the k smallest ``key`` of its group.

    ``k_of_n`` maps a group's row count to k. Ties on ``key`` are broken by
    ``tiebreak`` columns; rows equal in key and tiebreak are interchangeable,
    so the chosen multiset is the same on every run. ``position`` names a
    distinct number per row that spreads many rows of one key. ``df`` is read once per
    narrowing pass plus once for the result; persist it if it is costly.
    """
    gcols = list(groups) or ["_g"]
    base = df if groups else df.withColumn("_g", F.lit(0))

    state = (base.groupBy(*gcols).agg(F.count(F.lit(1)).alias("_n"))
             .select(*gcols, F.lit(0).cast("long").alias("_lo"), F.lit(LONG_MAX).cast("long").alias("_hi"),
                     F.least(F.greatest(k_of_n(F.col("_n")), F.lit(0)), F.col("_n")).cast("long").alias("_need"),
                     F.col("_n").alias("_inside")).transform(checkpointed))
    n_groups = state.count()

    def attach(frame: DataFrame, st: DataFrame) -> DataFrame:
        side = F.broadcast(st) if n_groups <= BROADCAST_GROUPS else st
        return frame.join(side, gcols, "inner")

    shift, crowded = 63, False
    while shift > 0:
        max_inside = state.agg(F.max(F.when((F.col("_need") > 0) & (F.col("_need") < F.col("_inside")),
                                            F.col("_inside")))).first()[0]
        if max_inside is None or max_inside <= EXACT_RANK_ROWS:
            break
        shift = max(shift - BUCKET_BITS, 0)
        inside = (attach(base.select(*gcols, key), state)
                  .where((F.col(key) >= F.col("_lo")) & (F.col(key) <= F.col("_hi"))
                         & (F.col("_need") > 0) & (F.col("_need") < F.col("_inside"))))
        per_bucket = inside.groupBy(*gcols, F.shiftright(F.col(key), shift).alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*gcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = per_bucket.withColumn("_cum", F.sum("_c").over(w))
        boundary = (cum.join(state.select(*gcols, "_need"), gcols)
                    .where((F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_c") < F.col("_need")))
                    .select(*gcols, "_b", "_c", (F.col("_need") - (F.col("_cum") - F.col("_c"))).alias("_need2")))
        state = (state.join(boundary, gcols, "left").select(
            *gcols,
            F.when(F.col("_b").isNotNull(), F.shiftleft(F.col("_b"), shift)).otherwise(F.col("_lo")).alias("_lo"),
            F.when(F.col("_b").isNotNull(), F.shiftleft(F.col("_b"), shift) + F.lit((1 << shift) - 1))
            .otherwise(F.col("_hi")).alias("_hi"),
            F.coalesce(F.col("_need2"), F.col("_need")).alias("_need"),
            F.coalesce(F.col("_c"), F.col("_inside")).alias("_inside")).transform(checkpointed))
    else:
        crowded = position is not None and state.where(F.col("_inside") > EXACT_RANK_ROWS).count() > 0

    joined = attach(base, state)
    in_range = (F.col(key) >= F.col("_lo")) & (F.col(key) <= F.col("_hi"))
    below = F.col(key) < F.col("_lo")
    everything = F.col("_need") >= F.col("_inside")
    # Rows in the boundary range are ranked; each group's range is small.
    boundary_rows = joined.where(in_range & (F.col("_need") > 0) & ~everything)
    copies = None
    if crowded:
        one_key = F.col("_lo") == F.col("_hi")
        spread = (boundary_rows.where(one_key).drop("_lo", "_hi", "_inside").withColumnRenamed("_need", "_quota")
                  .withColumn("_position", F.col(position).bitwiseAND(F.lit(LONG_MAX))))
        copies = flag_smallest(spread, "_position", lambda n: F.col("_quota"), [*gcols, "_quota"], (), flag)
        boundary_rows = boundary_rows.where(~one_key)
    order = [F.col(key)] + [F.col(c).asc_nulls_first() for c in tiebreak]
    ranked = boundary_rows.withColumn("_r", F.row_number().over(Window.partitionBy(*gcols).orderBy(*order)))
    picked = ranked.withColumn(flag, F.col("_r") <= F.col("_need")).drop("_r")
    rest = joined.where(~(in_range & (F.col("_need") > 0) & ~everything)).withColumn(
        flag, below | (in_range & everything))
    out = picked.unionByName(rest).drop("_lo", "_hi", "_need", "_inside")
    if copies is not None:
        out = out.unionByName(copies.drop("_quota", "_position"))
    return out if groups else out.drop("_g")


def sample_per_group(df: DataFrame, row_key: str, groups: Sequence[str], *, limit: int | None = None,
                     frac: float | None = None, seed: int = 42, salt: str = "sample",
                     tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exactly min(limit, n) or round(frac * n) rows of each group, without replacement."""
    if (limit is None) == (frac is None):
        raise ValueError("give exactly one of limit or frac")
    if frac is not None and frac >= 1:
        return df
    k = _k_at_most(limit) if limit is not None else _k_exact_round(frac)
    keyed, position = _keyed(df, row_key, seed, salt)
    flagged = flag_smallest(keyed, "_skey", k, groups, tiebreak, "_take", position)
    return flagged.where("_take").select(df.columns)


def split_test(df: DataFrame, row_key: str, test_frac: float = 0.2, seed: int = 42,
               salt: str = "split", tiebreak: Sequence[str] = (), flag: str = "is_test") -> DataFrame:
    """Flag exactly ceil(test_frac * n) rows as test; the rest are train."""
    keyed, position = _keyed(df, row_key, seed, salt)
    return flag_smallest(keyed, "_skey", _k_exact_ceil(test_frac), (), tiebreak, flag, position).drop("_skey")
