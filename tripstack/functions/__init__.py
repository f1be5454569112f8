"""Column expressions shared by the operators."""

from tripstack.functions.numeric import (
    cents, cents_to_decimal, half_up_mean, nan_to_null, np_round, sum_cents,
    to_decimal_checked, try_pct,
)
