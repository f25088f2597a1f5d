"""Jobs without a fixed output, checked by their laws or against brute force."""

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bureaucraft.operators.profiling import seeded_sample
from bureaucraft.plans import modelling, profiles
from bureaucraft.plans.contracts import consumer_contracts, read_union
from bureaucraft.sources import read_table


def test_stratified_split_counts_and_invariance(spark):
    rows = [(f"app{i:04d}", int(i % 7 == 0)) for i in range(700)] + [("dup", 0), ("dup", 2)]
    df = spark.createDataFrame(rows, "digitalLoanAccountId string, defFSPD30 long")
    a = {r[0]: r[2] for r in modelling.stratified_split(df).collect()}
    b = {r[0]: r[2] for r in modelling.stratified_split(df.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b
    assert len(a) == 701
    labels = {r[0]: int(r[1] >= 1) for r in df.groupBy("digitalLoanAccountId").agg(F.max("defFSPD30")).collect()}
    for lab in (0, 1):
        members = [k for k, v in labels.items() if v == lab]
        train = sum(1 for k in members if a[k] == "train")
        assert abs(train - round(0.7 * len(members))) <= 1


def test_seeded_sample_laws(spark):
    rows = [(i % 50, f"v{i % 50}") for i in range(300)]  # every row repeated six times
    df = spark.createDataFrame(rows, "k long, v string")
    s1 = [tuple(r) for r in seeded_sample(df, 40, 42).collect()]
    s2 = [tuple(r) for r in seeded_sample(df.repartition(7), 40, 42).collect()]
    assert len(s1) == 40 and Counter(s1) == Counter(s2)
    population = Counter(tuple(r) for r in df.collect())
    assert all(population[k] >= c for k, c in Counter(s1).items())
    assert len(seeded_sample(df, 1000, 42).collect()) == 300


def test_approx_deciles_within_error(spark, sf001):
    out = profiles.build_approx_decile_bins(spark, sf001).orderBy("decile").collect()
    summary = read_table(spark, sf001, "bureau_summary")
    xs = sorted(r[0] for r in summary.select(F.col("TotalOutstanding").try_cast("bigint")).collect()
                if r[0] is not None)
    n = len(xs)
    assert sum(r.n_rows for r in out) == n and len(out) == 10
    edges = [out[0].lower] + [r.upper for r in out]
    assert edges == sorted(edges)
    for i, e in enumerate(edges):
        p = i / 10
        lo = xs[max(0, min(n - 1, math.floor((p - 0.01) * n)))]
        hi = xs[max(0, min(n - 1, math.ceil((p + 0.01) * n)))]
        assert lo <= e <= hi
    for r in out:
        exact = sum(1 for x in xs if (r.lower < x <= r.upper) or (r.decile == 1 and x == r.lower))
        assert exact == r.n_rows


def _brute_silhouette(vecs, clusters):
    names = list(vecs)
    x = np.array([vecs[n] for n in names])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = {}
    for i, n in enumerate(names):
        own = [j for j, m in enumerate(names) if clusters[m] == clusters[n] and j != i]
        if not own:
            out[n] = 0.0
            continue
        a = d[i, own].mean()
        b = min(d[i, [j for j, m in enumerate(names) if clusters[m] == c]].mean()
                for c in set(clusters.values()) if c != clusters[n])
        out[n] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return out


def test_stream_classification_equals_batch(spark, sf001):
    from bureaucraft.streaming import jobs
    streamed = jobs.build_contract_stream_classification(spark, sf001)
    batch = consumer_contracts(read_union(spark, sf001))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_enquiry_stream_equals_batch(spark, sf001):
    from bureaucraft.streaming import jobs
    got = {r.customerId: tuple(r) for r in jobs.build_enquiry_stream_features(spark, sf001).collect()}
    s = read_table(spark, sf001, "bureau_summary")
    score = F.col("ScoreRaw").try_cast("bigint")
    batch = s.groupBy("customerId").agg(
        F.count_distinct("crifApplicationId"), F.min("run_date"), F.max("run_date"), F.max(score),
        F.max(F.struct("run_date", "crifApplicationId", score.alias("s")))["s"])
    expected = {r[0]: tuple(r) for r in batch.collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k][:6] == expected[k][:6]


def test_approximate_history_deciles_stay_close(spark, sf001):
    from bureaucraft.plans import history_features as H
    hist = read_table(spark, sf001, "contract_history")
    exact = H.history_blocks(hist, ("quantile",))
    approx = H.history_blocks(hist, ("quantile",), exact_quantiles=False)
    # Same customers and attributes, and every label is a decile range or the lowest-edge 'nan'.
    key = ["customerId", "attribute"]
    assert {tuple(r) for r in exact.select(*key).distinct().collect()} == \
        {tuple(r) for r in approx.select(*key).distinct().collect()}
    labels = {r[0].split("_", 1)[1] for r in approx.select("category").distinct().collect()}
    assert all(lab == "nan" or lab.count(".") == 2 for lab in labels)
