"""DuckDB expression builders for the reports' SQL statements.

The statements state each report's result in plain SQL over the input
tables; tests run them in DuckDB and compare with the Spark jobs. Money is
handled in integer cents so both engines round identically.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """Unscaled cents of a DECIMAL(p,2) expression."""
    return f"CAST(({expr}) * 100 AS BIGINT)"


def cents_to_dec(units: str, precision: int = 18) -> str:
    return (f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) "
            f"AS DECIMAL({precision},2))")


def half_up_div(num: str, den: str) -> str:
    return (f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) "
            f"// (2 * abs({den}))))")


def mean_half_up(sum_units: str, count: str) -> str:
    return f"CASE WHEN ({count}) > 0 THEN {cents_to_dec(half_up_div(sum_units, count))} END"


def mean_of(col: str) -> str:
    """Exact mean of a DECIMAL(p,2) column, half away from zero at 2 places."""
    return mean_half_up(f"sum({cents(col)})", f"count({col})")


def sum_of(col: str) -> str:
    return cents_to_dec(f"sum({cents(col)})")


def dec2(expr: str, precision: int = 10, scale: int = 2) -> str:
    """Double to DECIMAL via its shortest text, rounding half away from zero."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL({precision},{scale}))"
