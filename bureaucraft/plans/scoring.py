"""Scoring new applications with the saved default model.

Training saves two artefacts side by side: the feature preparation (means and
categories of the train rows) and the boosted trees.  Scoring loads both and fits
nothing, so an application's score depends on its own bureau summary alone.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.plans.modelling import (
    MODEL, PREPARATION, application_features, read_training_table, stratified_split, train_default_model,
)
from bureaucraft.session import materialize, new_run_folder
from bureaucraft.sources import read_table
from bureaucraft.streaming.upsert import latest_rows, upsert

KEY = "digitalLoanAccountId"


def score_applications(summary: DataFrame, model_folder: str) -> DataFrame:
    """Default probability of every application in the bureau summary, from its latest enquiry.

    Returns digitalLoanAccountId, crifApplicationId, run_date, probability and
    prediction (1 from a probability of one half).
    """
    rows = application_features(summary)
    prepared = PipelineModel.load(f"{model_folder}/{PREPARATION}").transform(rows)
    scored = GBTClassificationModel.load(f"{model_folder}/{MODEL}").transform(prepared)
    return (scored.withColumn("probability", vector_to_array("probability")[1])
            .select(KEY, "crifApplicationId", "run_date", "probability", (F.col("probability") >= 0.5).cast("bigint").alias("prediction")))


def update_scores(spark: SparkSession, summary: DataFrame, seen: DataFrame, model_folder: str, table_path: str) -> DataFrame:
    """Scores all applications that are not in ``seen`` into the table at ``table_path`` and returns its current rows.

    A repeated run replaces the scores of the same applications.
    """
    new = summary.join(seen.select(KEY), KEY, "left_anti")
    upsert(score_applications(new, model_folder), table_path)
    return latest_rows(spark, table_path, [KEY])


def build_application_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves a default model fitted on the train rows, then loads it to score every application outside the training data."""
    folder = new_run_folder(spark, "application_scoring")
    training = read_training_table(spark, base_dir)
    split = materialize(stratified_split(training))
    train_default_model(training, split, f"{folder}/model")
    return update_scores(spark, read_table(spark, base_dir, "bureau_summary"), split, f"{folder}/model", f"{folder}/scores")
