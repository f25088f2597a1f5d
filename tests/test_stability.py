"""The stability index against numpy, on made-up applications."""

import random

import numpy as np
import pytest

from bureaucraft.plans.stability import split_stability

SUMMARY = "digitalLoanAccountId string, crifApplicationId string, run_date string, customerId long, score string, empty string"


def _expected(base, later):
    known = [x for x in base if x is not None]
    edges = np.unique(np.round(np.percentile(known, range(10, 100, 10)), 6)) if known else []

    def spread(values):
        bins = [-1 if x is None else int(np.searchsorted(edges, x)) for x in values]
        return {b: bins.count(b) for b in bins}

    b, c = spread(base), spread(later)
    shares = [(max(b.get(k, 0), 0.5) / len(base), max(c.get(k, 0), 0.5) / len(later)) for k in b.keys() | c.keys()]
    return sum((y - x) * np.log(y / x) for x, y in shares)


def test_index_equals_numpy(spark):
    rng = random.Random(4)
    applications, summary, values = [], [], {"Train_Validation": [], "Test": []}
    for i in range(300):
        split = "Test" if i % 3 == 0 else "Train_Validation"
        score = rng.choice([None, "", "x", *(str(rng.randrange(40) + 15 * (split == "Test")) for _ in range(12))])
        applications += [(f"a{i}", split)] * (1 + i % 2)
        summary += [(f"a{i}", "r2", "2024-01-02", i, score, None), (f"a{i}", "r9", "2024-01-01", i, "999", None)]
        values[split].append(float(score) if score and score != "x" else None)
    apps = spark.createDataFrame([*applications, ("no summary", "Other")], "digitalLoanAccountId string, targetdataselectiontype string")
    table = spark.createDataFrame(summary, SUMMARY)
    got = {(r.feature, r.targetdataselectiontype): r for r in split_stability(apps, table).collect()}
    assert set(got) == {("score", "Test"), ("empty", "Test")}
    assert got["score", "Test"].psi == pytest.approx(_expected(values["Train_Validation"], values["Test"]))
    assert got["score", "Test"].n_missing == values["Test"].count(None)
    assert (got["empty", "Test"].psi, got["empty", "Test"].n_missing) == (0.0, 100)

    untrained = split_stability(apps.where("targetdataselectiontype = 'Test'"), table).collect()
    assert len(untrained) == 2 and all(r.psi is None for r in untrained)
