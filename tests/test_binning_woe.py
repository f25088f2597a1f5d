"""Bins and weight of evidence against hand-computed values."""

import math

import numpy as np
from pyspark.sql import functions as F

from bureaucraft.operators.binning import bin_equal_width, bin_quantiles, exact_percentiles, fixed_bin
from bureaucraft.operators.woe import woe_iv, woe_iv_smoothed


def test_fixed_bins_left_closed(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (4,), (5,), (6,), (7,), (None,)], "x long")
    assert [r[0] for r in df.select(fixed_bin(F.col("x"))).collect()] == ["-1", "0", "1-4", "1-4", "5-7", "5-7",
                                                                          ">7", None]


def test_equal_width(spark):
    df = spark.createDataFrame([(0,), (2,), (4,), (10,), (None,)], "x long")
    got = [(r.bin_index, r.bin_label) for r in bin_equal_width(df, "x").collect()]
    assert got == [(0, "Very Low"), (0, "Very Low"), (1, "Low"), (4, "Very High"), (None, None)]
    const = spark.createDataFrame([(3,), (3,)], "x long")
    assert {r.bin_index for r in bin_equal_width(const, "x").collect()} == {2}


def test_deciles_with_repeated_edges(spark):
    vals = [-1.0] * 6 + [1.0, 5.0, 9.0, 20.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [(r.x, r.bin_index, r.bin_label) for r in bin_quantiles(df, "x").collect()]
    # numpy: percentiles of the ten values at 0..100 step 10, repeated edges dropped
    assert got[:6] == [(-1.0, 0, "nan")] * 6
    assert got[6:] == [(1.0, 1, "-0.20-2.20"), (5.0, 2, "2.20-5.80"), (9.0, 3, "5.80-10.10"),
                       (20.0, 4, "10.10-20.00")]


def test_woe_plain_and_smoothed(spark):
    rows = [("a", 1)] + [("a", 0)] * 3 + [("b", 1)] * 3 + [("b", 0)] + [("c", 0)] * 2
    df = spark.createDataFrame(rows, "f string, y long")
    plain = {r.value: r for r in woe_iv(df, "f", "y").collect()}
    assert math.isclose(plain["a"].woe, 0.693147, abs_tol=1e-6)
    assert math.isclose(plain["b"].woe, -1.504077, abs_tol=1e-6)
    assert plain["c"].woe == float("inf") and plain["c"].iv == float("inf")
    assert math.isclose(plain["a"].iv, 0.173287, abs_tol=1e-6)
    smooth = {r.value: r for r in woe_iv_smoothed(df, ["f"], "y").collect()}
    assert math.isclose(smooth["a"].woe, -0.693147, abs_tol=1e-6)
    assert math.isclose(smooth["b"].woe, 1.504077, abs_tol=1e-6)
    assert math.isclose(smooth["c"].woe, -0.980829, abs_tol=1e-6)
    assert math.isclose(smooth["c"].iv, 0.204339, abs_tol=1e-6)
    total = sum(r.iv for r in smooth.values())
    assert all(math.isclose(r.feature_iv, total) for r in smooth.values())


def test_woe_null_feature_counts_in_totals(spark):
    rows = [("a", 1), ("a", 0), (None, 1), (None, 0), (None, 0)]
    df = spark.createDataFrame(rows, "f string, y long")
    plain = woe_iv(df, "f", "y").collect()
    assert [r.value for r in plain] == ["a"]
    assert math.isclose(plain[0].event_share, 0.5) and math.isclose(plain[0].non_event_share, 1 / 3)
    smooth = {r.value for r in woe_iv_smoothed(df, ["f"], "y").collect()}
    assert smooth == {"a", None}


def test_histogram_values_on_edges(spark):
    from decimal import Decimal
    from bureaucraft.operators.profiling import histogram
    # 0.00, 0.30, ..., 3.00: every value sits on a bin edge; 0.90 / 0.30 is 2.999... in floating point.
    vals = [Decimal(i * 30) / 100 for i in range(11)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x decimal(18,2)")
    got = sorted(histogram(df, "x").collect(), key=lambda r: r.bin)
    assert [r.n_rows for r in got] == [1, 1, 1, 1, 1, 1, 1, 1, 1, 2]
    const = spark.createDataFrame([(Decimal("5.00"),)] * 3, "x decimal(18,2)")
    one = histogram(const, "x").collect()
    assert [(r.bin, r.lower, r.upper, r.n_rows) for r in one] == [(0, 5.0, 5.0, 3)]


def test_exact_percentiles_by_group(spark):
    rng = np.random.default_rng(5)
    values = {
        "skewed": np.exp(rng.normal(0, 8, 501)) * rng.choice([-1, 1], 501), "ties": rng.integers(-2, 3, 400) * 1.0,
        "one": np.array([7.5]), "two": np.array([-1e300, 1e300]), None: np.array([0.0, 1e-9, 3.0, float("inf")]),
    }
    rows = [(g, float(x)) for g, xs in values.items() for x in xs] + [("ties", None), ("empty", None)]
    fractions = (0.0, 0.1, 0.25, 0.5, 0.9, 1.0)
    got = {r[0]: r[1] for r in exact_percentiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", fractions).collect()}
    assert set(got) == set(values)
    for group, xs in values.items():
        ordered = np.sort(xs)
        for f, p in zip(fractions, got[group]):
            place = f * (len(xs) - 1)
            low, high = ordered[int(np.floor(place))], ordered[int(np.ceil(place))]
            expected = low if low == high else low * (1 - place % 1) + high * (place % 1)
            assert p == expected or abs(p - expected) <= 1e-9 * abs(expected)
