"""Forecasts, walk-forward validation and areas under curves against plain re-computations."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from bureaucraft.operators.running import running_sums
from bureaucraft.plans import modelling, timelines, validation


def test_forecast_follows_the_moves_so_far(spark):
    day = lambda month: dt.date(2024, month, 28)
    rows = [("a", day(1), "Current"), ("a", day(2), "1-30"), ("a", day(3), "Current"), ("b", day(1), "Current"), ("b", day(2), "Current"),
            ("b", day(3), "1-30"), ("c", day(1), "180+"), ("d", day(3), "180+")]
    table = spark.createDataFrame([*rows, rows[0]], "loanAccountNumber string, snapshot_date date, dpd_bucket string")
    got = {(r.months_ahead, r.dpd_bucket): r.expected_loans for r in timelines.dpd_forecast(table, 3).collect()}
    names = ["1-30", "180+", "Current"]
    rates = np.array([[0, 0, 1], [0, 1, 0], [2 / 3, 0, 1 / 3]])  # nothing has moved from 180+
    loans = np.array([1.0, 1.0, 1.0])
    for month in range(4):
        assert np.allclose([got[month, n] for n in names], loans)
        loans = loans @ rates


def test_running_sums_and_curve_areas(spark):
    rng = random.Random(5)
    rows = [(g, round(rng.random(), 2), int(rng.random() < 0.4)) for g in "ab" for _ in range(400)] + [("one", 0.5, 1)]
    scored = spark.createDataFrame(rows, "g string, score double, label int")
    areas = {r.g: r.auc for r in modelling.area_under_curve(scored, ["g"]).collect()}
    assert areas.pop("one") is None
    for g, area in areas.items():
        pos, neg = ([s for h, s, y in rows if h == g and y == label] for label in (1, 0))
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert abs(area - wins / len(pos) / len(neg)) < 1e-12
    numbers = spark.range(1000).select(F.lit("x").alias("g"), "id")
    assert running_sums(numbers, ["g"], ["id"], ["id"]).where("id_before <> id * (id - 1) / 2").isEmpty()


def test_later_loans_change_no_earlier_month(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        bad = rng.random() < 0.3
        rows.append((dt.datetime(2023, 1 + i % 9, 1 + i % 28), 1, i % 4, int(bad or rng.random() < 0.1), 100, None, None, 1, 1, int(bad)))
    names = ("disbursementDateTime timestamp_ntz, n_enquiries long, n_contracts long, n_bad long, outstanding long, last_enquiry date, "
             "first_start date, n_active long, obsFSPD30 long, defFSPD30 long")
    table = spark.createDataFrame(rows, names)
    whole = {r.month: tuple(r) for r in validation.walk_forward(table).collect()}
    part = {r.month: tuple(r) for r in validation.walk_forward(table.where("disbursementDateTime < '2023-07-01'")).collect()}
    assert len(whole) == 9 and len(part) == 6
    for month, row in part.items():
        assert row[:4] == whole[month][:4] and (row[4] is None) == (month < dt.date(2023, 5, 1))
        assert row[4] is None or (np.allclose(row[4:], whole[month][4:]) and row[4] > 0.7)
    assert whole[dt.date(2023, 5, 1)][1] == sum(r[0] < dt.datetime(2023, 2, 1) for r in rows)
