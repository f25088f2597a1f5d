"""Streaming jobs resume from their checkpoint and merge later files into the upserted table."""

import os
import tempfile

from pyspark.sql import functions as F

from bureaucraft.sources import read_table
from bureaucraft.streaming import jobs
from bureaucraft.streaming.upsert import latest_rows, upsert


def _split_into_files(spark, sf001, name, folder, parts):
    full = read_table(spark, sf001, name)
    pieces = full.randomSplit(parts, seed=11)
    return full, pieces


def test_enquiry_stream_resumes_and_matches_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "src")
    table = os.path.join(src, "bureau_summary.parquet")
    full, pieces = _split_into_files(spark, sf001, "bureau_summary", src, [0.5, 0.3, 0.2])
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    pieces[0].coalesce(2).write.mode("append").parquet(table)
    jobs.start_enquiry_stream_features(spark, src, out, ckpt).awaitTermination()
    first = latest_rows(spark, out, ["customerId"]).count()
    # Later files: new customers, late rows for known customers and repeats of earlier rows.
    pieces[1].coalesce(1).write.mode("append").parquet(table)
    pieces[2].unionByName(pieces[0].limit(50)).coalesce(1).write.mode("append").parquet(table)
    jobs.start_enquiry_stream_features(spark, src, out, ckpt).awaitTermination()
    got = {r.customerId: tuple(r)[:6] for r in latest_rows(spark, out, ["customerId"]).collect()}
    score = F.col("ScoreRaw").try_cast("bigint")
    expected = {r[0]: tuple(r) for r in full.groupBy("customerId").agg(
        F.count_distinct("crifApplicationId"), F.min("run_date"), F.max("run_date"), F.max(score),
        F.max(F.struct("run_date", "crifApplicationId", score.alias("s")))["s"]).collect()}
    assert first < len(got) == len(expected)
    assert got == expected


def test_dpd_alerts_resume_and_late_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "src")
    table = os.path.join(src, "dpd_snapshots.parquet")
    full, pieces = _split_into_files(spark, sf001, "dpd_snapshots", src, [0.6, 0.4])
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    pieces[0].write.mode("append").parquet(table)
    jobs.start_dpd_stream_alerts(spark, src, out, ckpt).awaitTermination()
    pieces[1].write.mode("append").parquet(table)
    jobs.start_dpd_stream_alerts(spark, src, out, ckpt).awaitTermination()
    got = {r.loanAccountNumber: (r.first_breach_date, r.max_dpd)
           for r in latest_rows(spark, out, ["loanAccountNumber"]).collect()}
    agg = full.groupBy("loanAccountNumber").agg(
        F.min(F.when(F.col("Max_ever_DPD") >= 30, F.col("snapshot_date"))).alias("d"),
        F.max("Max_ever_DPD").alias("m")).where(F.col("d").isNotNull())
    assert got == {r[0]: (r[1], r[2]) for r in agg.collect()}


def test_contract_state_equals_latest_report_per_contract(spark, sf001):
    got = jobs.build_contract_state_upsert(spark, sf001)
    g = read_table(spark, sf001, "granted_contracts").withColumn("contract_key", jobs.contract_key())
    latest = g.groupBy("customerId", "contract_key").agg(
        F.max(F.struct("run_date", "LastUpdateDate")).alias("m"))
    assert got.count() == latest.count()
    # Every state row carries the latest (run_date, LastUpdateDate) of its contract.
    joined = got.join(latest, ["customerId", "contract_key"])
    assert joined.where((F.col("m.run_date") != F.col("run_date"))
                        | ~F.col("m.LastUpdateDate").eqNullSafe(F.col("LastUpdateDate"))).count() == 0
    assert got.where(F.col("CBContractCode").isNull()).count() == g.where(F.col("CBContractCode").isNull()) \
        .select("customerId", "contract_key").distinct().count()


def test_upserts_only_add_files_and_survive_a_failed_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    upsert(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string"), path)
    before = files()
    failing = spark.createDataFrame([(1, "x")], "k int, v string").select("k", F.raise_error(F.lit("lost")).cast("string").alias("v"))
    try:
        upsert(failing, path)
    except Exception as error:
        assert "lost" in str(error)
    changed = spark.createDataFrame([(2, None), (3, "d")], "k int, v string")
    upsert(changed, path)
    upsert(changed, path)  # replayed
    assert before < files()
    got = {tuple(r) for r in latest_rows(spark, path, ["k"]).collect()}
    assert got == {(1, "a"), (2, None), (3, "d"), (None, "c")}
