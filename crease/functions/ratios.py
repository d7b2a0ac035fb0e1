"""Exactly rounded ratios.

Every ratio the analyses report is rounded half away from zero from its exact
value.  Rounding a floating-point quotient gets ties wrong (23/40 is stored as
0.57499..., so it would round to 0.57), so integer ratios are rounded in whole
numbers of up to 38 digits instead: for n >= 0 and d > 0,

    round(n / d, s) = floor((2 * 10^s * n + d) / (2 * d)) / 10^s

and the sign of n is put back for negative numerators.  A zero or NULL
denominator gives NULL, never an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Whole numbers too large for 64 bits.
WHOLE = "decimal(38,0)"


def whole_ratio(num: Column, den: Column) -> Column:
    """num / den as a bigint, rounded half away from zero; NULL if den <= 0.

    Both may be any whole numbers; they are divided as such, never as doubles.
    """
    n, d = num.cast(WHOLE), F.when(den > 0, den.cast(WHOLE))
    doubled = (F.abs(n) * F.lit(2).cast(WHOLE)).cast(WHOLE)
    return F.signum(num).cast("long") * F.call_function("div", (doubled + d).cast(WHOLE), (d * F.lit(2).cast(WHOLE)).cast(WHOLE))


def scaled_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """round(num / den, scale) * 10^scale as an exact integer (bigint); NULL if den <= 0."""
    return whole_ratio((num.cast(WHOLE) * F.lit(10**scale).cast(WHOLE)).cast(WHOLE), den)


def ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """round(num / den, scale), half away from zero, as a double; NULL if den <= 0.

    `num` and `den` must be integer-valued; fold constant factors such as 100
    or 6 into `num`.
    """
    return (scaled_ratio(num, den, scale) / F.lit(10**scale)).cast("double")


def round_half_up(x: Column, scale: int = 2) -> Column:
    """Round a double half away from zero; for values that are not integer ratios."""
    p = 10**scale
    return (F.signum(x) * F.floor(F.abs(x) * p + F.lit(0.5)) / F.lit(p)).cast("double")


def sql_ratio(num: str, den: str, scale: int = 2) -> str:
    """The same exact ratio as SQL text, for reference queries."""
    p = 10**scale
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({num}) * "
        f"((abs(CAST({num} AS BIGINT)) * {2 * p} + ({den})) // (2 * ({den}))) "
        f"/ {p}.0 END)"
    )


def sql_scaled_ratio(num: str, den: str, scale: int = 2) -> str:
    """round(num / den, scale) * 10^scale as an exact integer, as SQL text."""
    p = 10**scale
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(sign({num}) AS BIGINT) * "
        f"((abs(CAST({num} AS BIGINT)) * {2 * p} + ({den})) // (2 * ({den}))) END)"
    )


def sql_round_half_up(x: str, scale: int = 2) -> str:
    """round_half_up as SQL text."""
    p = 10**scale
    return f"(sign({x}) * floor(abs({x}) * {p} + 0.5) / {p}.0)"
