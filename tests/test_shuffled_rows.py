"""Large intermediate rows are built where they are used, not shuffled."""

from pyspark.sql import functions as F

from bureaucraft.operators.frames import pivot_wide, rows_with_partner
from bureaucraft.plans import application_profile, history_features
from bureaucraft.sources import read_table


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_history_is_shuffled_before_it_is_stacked(spark, sf001):
    features = history_features.category_features(read_table(spark, sf001, "contract_history"))
    assert _shuffles(features) == 1


def test_wide_rows_are_not_shuffled(spark):
    long = spark.range(600).select((F.col("id") % 20).alias("k"), F.concat(F.lit("c"), F.floor(F.col("id") / 20)).alias("name"), "id")
    wide = pivot_wide(long, ["k"], "name", "id", fill=-1)
    assert _shuffles(wide) == 1
    assert {r.k: r.c29 for r in wide.collect()} == {k: 580 + k for k in range(20)}


def _shuffles_of(spark, build, column):
    """How often the rows of the scans that read ``column`` are shuffled when no table is small enough to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = build()._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    depth = [next((i for i, c in enumerate(line) if c.isalpha()), 0) for line in lines]
    counts = []
    for at, line in enumerate(lines):
        if "FileScan parquet" in line and f"{column}#" in line:
            above, level = 0, depth[at]
            for i in range(at - 1, -1, -1):
                if depth[i] < level:
                    level = depth[i]
                    above += lines[i][level:].startswith("Exchange")
            counts.append(above)
    return counts


def test_rows_with_a_partner_stay_and_most_others_go(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("a"), (F.col("id") % 7).alias("b"), "id")
    rows = rows.union(rows.where("id < 50")).union(spark.createDataFrame([(None, 1, -1)], "a string, b long, id long"))
    others = rows.where("id % 5 = 0").select("b", "a")
    kept = rows_with_partner(rows, others, ["a", "b"])
    assert kept.columns == rows.columns and _shuffles(kept.select("id")) == 1  # the marks only
    assert kept.join(others, ["a", "b"], "left_semi").count() == 4010
    assert kept.count() < 4100


def test_contracts_are_shuffled_before_their_categories_are_listed(spark, sf001, monkeypatch):
    counted = []

    def recorded(long, *args, **kwargs):
        counted.append(_shuffles(long))
        return pivot_wide(long, *args, **kwargs)

    monkeypatch.setattr(application_profile, "pivot_wide", recorded)
    application_profile.build_application_contract_profile(spark, sf001)
    assert counted == [2]  # the contracts and the loans
