"""Testing a default model as it would have been used, month by month."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.functions import day_of
from bureaucraft.plans.modelling import area_under_curve
from bureaucraft.plans.timelines import build_point_in_time_features
from bureaucraft.session import materialize

COUNTS = ("n_enquiries", "n_contracts", "n_active", "n_bad", "outstanding")
DATES = ("last_enquiry", "first_start")
OUTCOME_MONTHS = 3  # after these, the first two instalments of a loan can be judged


def _judged_loans(features: DataFrame) -> DataFrame:
    """Loans with a known outcome: day and month of disbursement, label and feature vector.

    Dates count as days before disbursement, with -1 where there is none; amounts and
    counts are taken as logarithms.
    """
    day = day_of("disbursementDateTime")
    inputs = [F.signum(c) * F.log1p(F.abs(F.col(c).cast("double"))) for c in COUNTS]
    inputs += [F.coalesce(F.datediff(day, c), F.lit(-1)).cast("double") for c in DATES]
    names = [*COUNTS, *DATES]
    rows = features.where("obsFSPD30 >= 1").select(
        day.alias("day"), F.to_date(F.trunc(day, "month")).alias("month"), F.when(F.col("defFSPD30") >= 1, 1.0).otherwise(0.0).alias("label"),
        *[c.alias(n) for c, n in zip(inputs, names)])
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("day", "month", "label", "features")


def _months_earlier(month: dt.date, months: int) -> dt.date:
    at = month.year * 12 + month.month - 1 - months
    return dt.date(at // 12, at % 12 + 1, 1)


def walk_forward(features: DataFrame, parallelism: int = 4) -> DataFrame:
    """One row per month of disbursement: a fresh model's results on that month's loans.

    The model is trained on loans disbursed so long before that their outcome was
    known on the month's first day.  Area and mean probability are NULL unless those
    hold both outcomes; the area also needs both in the month itself.
    """
    loans = materialize(_judged_loans(features))
    # One row per month and outcome: the calendar that drives the fits.
    counts = {(r["month"], r["label"]): r["count"] for r in loans.groupBy("month", "label").count().collect()}
    months = sorted({month for month, _ in counts})

    def seen(until: dt.date, label: float) -> int:
        return sum(n for (month, of), n in counts.items() if month < until and of == label)

    def scored(month: dt.date) -> DataFrame | None:
        until = _months_earlier(month, OUTCOME_MONTHS)
        if not (seen(until, 0.0) and seen(until, 1.0)):
            return None
        model = LogisticRegression(maxIter=30, regParam=0.01).fit(loans.where(F.col("day") < F.lit(until)))
        return model.transform(loans.where(F.col("month") == F.lit(month))).select("month", "label", vector_to_array("probability")[1].alias("score"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = [part for part in pool.map(scored, months) if part is not None]
    trained = [(m, sum(seen(_months_earlier(m, OUTCOME_MONTHS), of) for of in (0.0, 1.0)), counts.get((m, 0.0), 0) + counts.get((m, 1.0), 0),
                counts.get((m, 1.0), 0)) for m in months]
    report = features.sparkSession.createDataFrame(trained, "month date, n_train bigint, n_test bigint, n_default bigint")
    if not parts:
        return report.select("*", F.lit(None).cast("double").alias("auc"), F.lit(None).cast("double").alias("mean_probability"))
    scores = materialize(reduce(DataFrame.unionByName, parts))
    means = scores.groupBy("month").agg(F.avg("score").alias("mean_probability"))
    return (report.join(area_under_curve(scores, ["month"]), "month", "left").join(means, "month", "left")
            .select("month", "n_train", "n_test", "n_default", "auc", "mean_probability"))


def build_walk_forward_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly results of a default model on bureau features known at disbursement."""
    return walk_forward(build_point_in_time_features(spark, base_dir))
