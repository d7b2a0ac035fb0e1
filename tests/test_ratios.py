"""Exact rounding of integer ratios, checked against rational arithmetic."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions.ratios import ratio, round_half_up, scaled_ratio


def half_up(n: int, d: int, scale: int) -> float | None:
    if d <= 0:
        return None
    q = Fraction(n, d) * 10**scale
    whole = int(abs(q) + Fraction(1, 2))
    return (whole if q >= 0 else -whole) / 10**scale


def test_tie_that_floating_point_rounds_down(spark):
    # 23/40 = 0.575 exactly, stored as 0.57499... in binary floating point.
    row = spark.range(1).select(ratio(F.lit(23), F.lit(40)).alias("r")).first()
    assert row.r == 0.58


def test_zero_and_null_denominators_give_null(spark):
    row = spark.range(1).select(
        ratio(F.lit(5), F.lit(0)).alias("zero"),
        ratio(F.lit(5), F.lit(None).cast("long")).alias("null"),
        ratio(F.lit(None).cast("long"), F.lit(3)).alias("null_num"),
    ).first()
    assert row.zero is None and row.null is None and row.null_num is None


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-100_000, 1_000_000), st.integers(0, 5_000)), min_size=200, max_size=200
    )
)
def test_matches_rational_arithmetic(spark, pairs):
    pairs = pairs + [(23, 40), (1, 8), (5, 2), (-5, 2), (0, 7), (7, 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n",
        "d",
        ratio(F.col("n"), F.col("d"), 2).alias("r2"),
        ratio(F.col("n"), F.col("d"), 5).alias("r5"),
        scaled_ratio(F.col("n"), F.col("d"), 4).alias("s4"),
    ).collect()
    for r in got:
        assert r.r2 == half_up(r.n, r.d, 2), (r.n, r.d)
        assert r.r5 == half_up(r.n, r.d, 5), (r.n, r.d)
        expected = half_up(r.n, r.d, 4)
        assert r.s4 == (None if expected is None else round(expected * 10_000)), (r.n, r.d)


@pytest.mark.parametrize(
    "x, expected", [(2.375, 2.38), (-2.375, -2.38), (0.0, 0.0), (1.004999, 1.0), (12.5, 12.5)]
)
def test_round_half_up_doubles(spark, x, expected):
    assert spark.range(1).select(round_half_up(F.lit(x)).alias("r")).first().r == expected


@pytest.mark.parametrize("total", [10**12 + 1, 10**12 + 5, 3 * 10**13 + 7])
def test_very_large_totals_keep_five_decimals(spark, total):
    for balls in (8, 7 * 10**11, 640_000_000_003):
        row = spark.range(1).select(scaled_ratio(F.lit(total), F.lit(balls), 5).alias("r")).first()
        assert row.r == (2 * total * 10**5 + balls) // (2 * balls)
