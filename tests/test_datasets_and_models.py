"""Dataset invariants, and reports/metrics recomputed independently from the same rows."""

import math

import duckdb
import numpy as np
from pyspark.sql import functions as F

from bureaucraft.plans import labels, modelling
from bureaucraft.sources import read_table


def test_cohort_and_labelled_keys(spark, sf001):
    cohort = labels.build_useful_hit_cohort(spark, sf001)
    assert cohort.count() == cohort.select("digitalLoanAccountId").distinct().count()
    assert cohort.where(F.col("usefulHit") != 1).count() == 0
    lm = read_table(spark, sf001, "loan_master")
    hits = labels.build_useful_hit_flags(spark, sf001).where("usefulHit = 1")
    summ = read_table(spark, sf001, "bureau_summary").select("digitalLoanAccountId", "crifApplicationId")
    expected = (lm.where("disbursementDateTime IS NOT NULL AND termsAndConditionsSubmitDateTime IS NOT NULL")
                .join(summ, ["digitalLoanAccountId", "crifApplicationId"], "left_semi")
                .join(hits, ["digitalLoanAccountId", "crifApplicationId"], "left_semi")
                .select("digitalLoanAccountId").distinct())
    assert {r[0] for r in expected.collect()} == {r[0] for r in cohort.select("digitalLoanAccountId").collect()}
    # Each returned loan row exists in the loan table with the same columns.
    assert cohort.select("digitalLoanAccountId", "customerId", "loanAccountNumber", "crifApplicationId").join(
        lm, ["digitalLoanAccountId", "customerId", "loanAccountNumber", "crifApplicationId"], "left_anti"
    ).count() == 0
    keys = labels.build_labelled_keys(spark, sf001)
    assert keys.count() == keys.select("digitalLoanAccountId").distinct().count()
    assert {r[0] for r in keys.select("LoanProduct").distinct().collect()} <= {"Quick", "SIL-Instore"}


def test_bureau_score_metrics_against_numpy(spark, sf001):
    scored = modelling.bureau_scored(modelling.read_training_table(spark, sf001)).toPandas()
    y, p, s = scored["label"].to_numpy(), scored["prediction"].to_numpy(), scored["score"].to_numpy()
    tp = int(((y == 1) & (p == 1)).sum()); fp = int(((y == 0) & (p == 1)).sum())
    tn = int(((y == 0) & (p == 0)).sum()); fn = int(((y == 1) & (p == 0)).sum())
    m = modelling.classification_metrics(spark.createDataFrame(scored)).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (tp, fp, tn, fn)
    n = tp + fp + tn + fn
    acc = (tp + tn) / n
    pe = ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / n ** 2
    assert math.isclose(m.accuracy, acc) and math.isclose(m.kappa, (acc - pe) / (1 - pe))
    mcc = (tp * tn - fp * fn) / math.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    assert math.isclose(m.mcc, mcc)
    roc = modelling.roc_curve(spark.createDataFrame(scored)).collect()
    thresholds = sorted(set(s), reverse=True)
    P, N = (y == 1).sum(), (y == 0).sum()
    pts = [(0.0, 0.0)] + [(((s >= t) & (y == 0)).sum() / N, ((s >= t) & (y == 1)).sum() / P) for t in thresholds]
    auc = sum((pts[i][0] - pts[i - 1][0]) * (pts[i][1] + pts[i - 1][1]) / 2 for i in range(1, len(pts)))
    assert len(roc) == len(thresholds) + 1
    assert all(math.isclose(r.auc, auc) for r in roc)
    cm = {(r.actual, r.predicted): r for r in modelling.confusion_matrix(spark.createDataFrame(scored)).collect()}
    assert cm[(1, 1)].n_rows == tp and math.isclose(cm[(0, 1)].pct_of_actual, 100 * fp / (fp + tn))


def test_model_laws(spark, sf001):
    prepared = modelling.read_prepared(spark, sf001)
    split = {r.digitalLoanAccountId: r.split for r in prepared.select("digitalLoanAccountId", "split").collect()}
    import tempfile
    path = tempfile.mkdtemp(prefix="run-") + "/gbt"
    scores = modelling.boosted_model_scores(prepared, path).collect()
    assert {r.digitalLoanAccountId for r in scores} == {k for k, v in split.items() if v == "test"}
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability >= 0.5) for r in scores)
    from pyspark.ml.classification import GBTClassificationModel
    assert GBTClassificationModel.load(path).numFeatures > 0
    board = {r.model: r for r in modelling.compare_models(prepared, folds=3).collect()}
    assert set(board) == {"logistic_regression", "linear_svm", "decision_tree", "random_forest",
                          "gradient_boosted_trees", "gaussian_naive_bayes", "ridge", "dummy"}
    for r in board.values():
        for v in (r.accuracy, r.recall, r.precision, r.f1):
            assert 0.0 <= v <= 1.0
        assert r.auc is None or 0.0 <= r.auc <= 1.0
        assert -1.0 <= r.kappa <= 1.0 and -1.0 <= r.mcc <= 1.0
    d = board["dummy"]
    assert (d.recall, d.precision, d.f1, d.kappa, d.mcc, d.auc) == (0.0, 0.0, 0.0, 0.0, 0.0, 0.5)
