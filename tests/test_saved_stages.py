"""Saved stages are reused until an input changes; saved models score new applications without fitting."""

import os
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from bureaucraft.plans import scoring
from bureaucraft.sources import read_table


def _built(saved):
    return {name: stage.built for name, stage in saved.items()}


def test_new_applications_are_scored_by_the_saved_model(spark, sf001, monkeypatch):
    from bureaucraft.plans.modelling import read_training_table, stratified_split, train_default_model
    from bureaucraft.session import materialize
    root = tempfile.mkdtemp(prefix="run-")
    model, table = os.path.join(root, "model"), os.path.join(root, "scores")
    training = read_training_table(spark, sf001)
    split = materialize(stratified_split(training))
    test_scores = {r.digitalLoanAccountId: r.probability for r in train_default_model(training, split, model).collect()}

    def refuse(*_):
        raise AssertionError("scoring must not fit")

    monkeypatch.setattr(Pipeline, "fit", refuse)
    summary = read_table(spark, sf001, "bureau_summary")
    scores = scoring.update_scores(spark, summary, split, model, table).collect()
    expected = {r[0] for r in summary.select("digitalLoanAccountId").collect()} - {r[0] for r in split.select("digitalLoanAccountId").collect()}
    assert len(scores) == len(expected) and {r.digitalLoanAccountId for r in scores} == expected
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability >= 0.5) for r in scores)
    # Repeated rows and a repeated run change nothing, and fewer applications get the same scores.
    assert sorted(scoring.update_scores(spark, summary.union(summary), split, model, table).collect()) == sorted(scores)
    few = summary.where(F.crc32(F.col("digitalLoanAccountId").cast("binary")) % 5 == 0)
    assert set(scoring.score_applications(few.join(split, "digitalLoanAccountId", "left_anti"), model).collect()) <= set(scores)
    # Applications seen in training score the same here as when the model was tested.
    tested = scoring.score_applications(training.select(summary.columns), model).collect()
    assert {r.digitalLoanAccountId: r.probability for r in tested if r.digitalLoanAccountId in test_scores} == test_scores
