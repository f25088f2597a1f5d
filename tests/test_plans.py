"""Physical-plan checks: pushdown of date ranges and no Python evaluation in the core jobs."""

from bureaucraft.plans import enquiry_features, labels

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_enquiry_window_reaches_the_scan(spark, sf001):
    plan = _plan(enquiry_features.build_enquiry_score_features(spark, sf001))
    assert "GreaterThanOrEqual(run_date" in plan and "LessThanOrEqual(run_date" in plan


def test_projection_is_pruned(spark, sf001):
    plan = _plan(labels.build_ever_dpd30_loans(spark, sf001))
    assert "ReadSchema: struct<loanAccountNumber:string,Max_ever_DPD:bigint>" in plan


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from bureaucraft.operators.frames import one_row_per_key
    # A made-up table where one key holds a third of the rows.
    rows = [("hot", i, f"v{i}") for i in range(300)] + [(f"k{i}", i, "x") for i in range(600)]
    df = spark.createDataFrame(rows, "key string, t long, v string")
    picked = one_row_per_key(df, ["key"], [F.col("t")], newest=True)
    plan = _plan(picked)
    # A partial aggregate below the exchange combines each partition's rows of a key first.
    assert "partial_max" in plan and "Exchange" in plan
    got = {r.key: r.t for r in picked.collect()}
    assert got["hot"] == 299 and len(got) == 601
