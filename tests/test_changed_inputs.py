"""Refreshes after inputs change, and small inputs with gaps, single values and names that differ in case."""

import os

import pytest
from pyspark.sql import functions as F

from bureaucraft.operators import profiling
from bureaucraft.plans import profiles
from bureaucraft.streaming import daily_refresh


def test_refresh_follows_changed_delinquency(spark, sf001, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    for name in os.listdir(sf001):
        if name != "loan_delinquency.parquet":
            os.symlink(os.path.join(sf001, name), base / name)
    loans = spark.read.parquet(f"{sf001}/loan_delinquency.parquet")
    changed = base / "loan_delinquency.parquet"
    loans.withColumn("min_inst_def30", F.lit(None).cast("bigint")).write.parquet(str(changed))
    table = str(tmp_path / "table")
    before = daily_refresh.refresh(spark, str(base), table).agg(F.sum("defFSPD30"), F.count(F.lit(1))).first()
    loans.write.mode("overwrite").parquet(str(changed))
    after = daily_refresh.refresh(spark, str(base), table).agg(F.sum("defFSPD30"), F.count(F.lit(1))).first()
    full = daily_refresh.refresh(spark, str(base), str(tmp_path / "fresh")).agg(F.sum("defFSPD30"), F.count(F.lit(1))).first()
    assert before != after == full


def test_percentile_brackets_keep_empty_ones(spark):
    def brackets(values):
        df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
        return [(r.bracket, r.n_customers) for r in profiles.percentile_brackets(df, "id", F.col("v")).orderBy("bracket").collect()]

    got = brackets([1.0, 1.0, 2.0, 2.0, 2.0] + [3.0] * 7)
    assert [b for b, _ in got] == list(range(1, len(got) + 1)) and sum(n for _, n in got) == 12 and 0 in [n for _, n in got]
    assert brackets([5.0]) == [(1, 1)]
    assert brackets([]) == []


def test_brands_and_types_that_differ_in_case(spark):
    rows = [("A", "Car", "1"), ("A", "car", "1"), ("A", "car", "2"), ("B", "Car", None)]
    got = profiles.brand_type_customers(spark.createDataFrame(rows, "GoodBrand string, GoodTypeDesc string, customerId string"))
    assert {tuple(r) for r in got.collect()} == {("A", "Car", 1), ("A", "car", 2), ("B", "Car", 0), ("B", "car", 0)}


def test_associations_of_large_and_constant_values(spark):
    rows = [(1e9 + x, 7.0, c) for x, c in ((0, "a"), (1, "a"), (2, "b"), (3, "b"))]
    df = spark.createDataFrame(rows, "x double, k double, c string")
    got = {(r.column_a, r.column_b): r.value for r in profiling.associations(df, ["x", "k"], ["c"]).collect()}
    assert got["x", "c"] == pytest.approx(0.8 ** 0.5) and got["x", "k"] is None and got["k", "c"] is None
