"""Profiles checked against pandas/numpy computations on the same rows."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from bureaucraft.operators import profiling
from bureaucraft.plans import profiles
from bureaucraft.sources import read_table


def _entropy(counts):
    p = counts / counts.sum()
    return float(-(p * np.log(p)).sum())


def test_associations_against_pandas(spark, sf001):
    num = list(profiles.ASSOCIATION_NUMERIC)
    cat = list(profiles.ASSOCIATION_CATEGORICAL)
    lm = read_table(spark, sf001, "loan_master")
    pdf = lm.select(*[lm[c].cast("double").alias(c) for c in num], *cat).toPandas()
    got = {(r.column_a, r.column_b, r.measure): r.value for r in profiling.associations(lm, num, cat).collect()}
    for i, a in enumerate(num):
        for b in num[i + 1:]:
            sub = pdf[[a, b]].dropna()
            assert math.isclose(got[(a, b, "pearson")], np.corrcoef(sub[a], sub[b])[0, 1], abs_tol=1e-9)
    for a in num:
        for b in cat:
            sub = pdf[[a, b]].copy()
            sub = sub[sub[a].notna()]
            sub[b] = sub[b].fillna("<NULL>")
            mean = sub[a].mean()
            between = sum(len(g) * (g.mean() - mean) ** 2 for _, g in sub.groupby(b)[a])
            total = ((sub[a] - mean) ** 2).sum()
            assert math.isclose(got[(a, b, "correlation_ratio")], math.sqrt(between / total), abs_tol=1e-9)
    for a in cat:
        for b in cat:
            if a == b:
                continue
            sub = pdf[[a, b]].fillna("<NULL>")
            ha = _entropy(sub[a].value_counts().to_numpy())
            joint = sub.groupby([a, b]).size()
            hab = 0.0
            n = len(sub)
            for (va, vb), c in joint.items():
                nb = (sub[b] == vb).sum()
                hab -= c / n * math.log(c / nb)
            expected = None if ha == 0 else (ha - hab) / ha
            if expected is None:
                assert got[(a, b, "uncertainty")] is None
            else:
                assert math.isclose(got[(a, b, "uncertainty")], expected, abs_tol=1e-9)


def test_kernel_density_and_histogram(spark, sf001):
    lm = read_table(spark, sf001, "loan_master")
    x = np.array([float(r[0]) for r in lm.select("disbursedloanamount").collect() if r[0] is not None])
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 100)
    dens = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    got = sorted(profiling.kernel_density(lm, "disbursedloanamount").collect(), key=lambda r: r.point)
    assert len(got) == 100
    for r in got:
        assert math.isclose(r.x, grid[r.point], rel_tol=1e-9)
        assert math.isclose(r.density, dens[r.point], rel_tol=1e-7)
    y = np.array([float(r[0]) for r in lm.select("loanRequestAmount").collect() if r[0] is not None])
    hist = sorted(profiling.histogram(lm, "loanRequestAmount").collect(), key=lambda r: r.bin)
    counts, edges = np.histogram(y, bins=10)
    assert [r.n_rows for r in hist] == list(counts)
    assert all(math.isclose(r.lower, edges[i]) for i, r in enumerate(hist))


def test_missing_and_distinct_profiles(spark, sf001):
    g = read_table(spark, sf001, "granted_contracts")
    pdf = g.toPandas()
    miss = {r.column_name: r for r in profiling.missing_profile(g).collect()}
    assert [miss[c].position for c in g.columns] == list(range(1, len(g.columns) + 1))
    for c in g.columns:
        assert miss[c].n_null == int(pdf[c].isna().sum())
        assert miss[c].n_blank == int((pdf[c] == "").sum())
    approx = {r.column_name: r.approx_distinct for r in profiling.approx_distinct_profile(g).collect()}
    for c in g.columns:
        exact = pdf[c].dropna().astype(str).nunique()
        if exact <= 1:
            assert approx[c] == exact
        else:
            assert abs(approx[c] - exact) <= 0.15 * exact


def test_percentile_brackets_against_numpy(spark, sf001):
    emp = read_table(spark, sf001, "employment_records").toPandas()
    emp["g"] = pd.to_numeric(emp["GrossIncome"], errors="coerce")
    per = emp.groupby("customerId")["g"].max()
    per = per[per > 0]
    edges = np.unique(np.round(np.percentile(per.to_numpy(), np.arange(0, 101, 10)), 9))
    got = sorted(profiles.build_percentile_brackets(spark, sf001).collect(), key=lambda r: r.bracket)
    idx = np.maximum(np.searchsorted(edges, per.to_numpy(), side="left"), 1)
    expected = pd.Series(idx).value_counts().sort_index()
    assert [r.bracket for r in got] == list(expected.index)
    assert [r.n_customers for r in got] == list(expected.to_numpy())
    for r in got:
        assert math.isclose(r.lower, edges[r.bracket - 1]) and math.isclose(r.upper, edges[r.bracket])


def test_table_profile_sections(spark, sf001):
    lm = read_table(spark, sf001, "loan_master")
    prof = profiles.table_profile(lm, target="defFPD30").collect()
    n = lm.count()
    missing = {(r.column_name, r.key): r.value for r in prof if r.section == "missing"}
    assert all(missing[(c, "n_rows")] == str(n) for c in lm.columns)
    frequent = [r for r in prof if r.section == "frequent"]
    per_col = {}
    for r in frequent:
        per_col[r.column_name] = per_col.get(r.column_name, 0) + 1
    assert set(per_col) == set(lm.columns) and max(per_col.values()) <= 5
    assert any(r.section == "defFPD30_rate" for r in prof)


def test_leasing_and_employment_profiles(spark, sf001):
    lease = read_table(spark, sf001, "leased_goods")
    lp = profiles.leasing_profile(lease).collect()
    positive = lease.select("customerId", F.col("GoodValue").try_cast("double").alias("v")) \
        .groupBy("customerId").agg(F.max("v").alias("v")).where("v > 0").count()
    assert sum(int(r.value) for r in lp if r.section == "value_bracket") == positive
    grid = {(r.key, r.detail): int(r.value) for r in lp if r.section == "brand_type"}
    direct = {(r[0], r[1]): r[2] for r in profiles.brand_type_customers(lease).collect()}
    assert grid == direct
    emp = read_table(spark, sf001, "employment_records")
    ep = profiles.employment_profile(emp).collect()
    cover = {(r.key, r.detail): r.value for r in ep if r.section == "hire_date_coverage"}
    dc = {r.column_name: r for r in profiling.date_coverage(emp, ["DateHiredFrom", "DateHiredTo"]).collect()}
    for c, r in dc.items():
        assert cover[(c, "n_readable")] == str(r.n_readable)
        assert cover[(c, "earliest")] == (r.earliest.isoformat() if r.earliest else None)
