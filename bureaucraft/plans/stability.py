"""Drift of bureau features between the training period and later applications.

The population stability index compares how applications spread over a feature's
bins.  Bins are the deciles of the training period plus one for missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaucraft.functions import parse_double
from bureaucraft.operators.binning import DECILES, distinct_edges, exact_percentiles
from bureaucraft.operators.frames import one_row_per_key, stack_columns
from bureaucraft.plans.contracts import read_union
from bureaucraft.plans.datasets import dataset_labels
from bureaucraft.plans.modelling import feature_columns
from bureaucraft.session import materialize
from bureaucraft.sources import read_table

SPLIT = "targetdataselectiontype"
BASE_SPLIT, LATER_SPLITS = "Train_Validation", ("Test", "Other")
MISSING = -1


def split_stability(applications: DataFrame, summary: DataFrame) -> DataFrame:
    """Stability index of every numeric summary feature for each later split that occurs.

    ``applications`` holds digitalLoanAccountId and its time split; repeats count
    once, and the newest enquiry gives the features.  A bin that only one of the
    two splits fills counts half an application in the other.  The index is NULL
    without applications of the training period.
    """
    numeric, _ = feature_columns(summary)
    order = ["run_date", "crifApplicationId"]
    latest = one_row_per_key(summary.select("digitalLoanAccountId", *order, *numeric), ["digitalLoanAccountId"],
                             prefer=[F.col(c) for c in order], newest=True)
    values = latest.select("digitalLoanAccountId", *[parse_double(c).alias(c) for c in numeric])
    rows = materialize(applications.select("digitalLoanAccountId", SPLIT).distinct().join(values, "digitalLoanAccountId"))
    long = stack_columns(rows, [SPLIT], numeric, "feature", "x", cast=None)

    edges = (exact_percentiles(long.where(F.col(SPLIT) == BASE_SPLIT), ["feature"], "x", DECILES[1:-1])
             .select("feature", distinct_edges(F.col("percentiles"), 6).alias("edges")))
    below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("x")))
    # The edges have one row per feature.
    binned = long.join(F.broadcast(edges), "feature", "left").withColumn("bin", F.when(F.col("x").isNull(), MISSING).otherwise(below))
    counts = binned.groupBy("feature", "bin").agg(*[F.count_if(F.col(SPLIT) == s).alias(s) for s in (BASE_SPLIT, *LATER_SPLITS)])
    later = F.array(*[F.struct(F.lit(s).alias(SPLIT), F.col(s).alias("n")) for s in LATER_SPLITS])
    pairs = counts.select("feature", "bin", F.col(BASE_SPLIT).alias("base"), F.inline(later))

    def share(count: str) -> Column:
        total = F.sum(count).over(Window.partitionBy("feature", SPLIT))
        return F.try_divide(F.greatest(F.col(count).cast("double"), F.lit(0.5)), total)

    b, c = F.col("base_share"), F.col("share")
    return (pairs.withColumns({"base_share": share("base"), "share": share("n")})
            .groupBy("feature", SPLIT).agg(
                F.sum(F.when(F.col("bin") == MISSING, F.col("n")).otherwise(0)).alias("n_missing"),
                F.sum(F.when(F.col("base") + F.col("n") > 0, (c - b) * F.log(c / b))).alias("psi"),
                F.sum("n").alias("applications"))
            .where("applications > 0").drop("applications"))


def build_split_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stability index of the bureau summary's numeric features for the applications of the modelling dataset."""
    applications = dataset_labels(read_table(spark, base_dir, "loan_master"), read_union(spark, base_dir),
                                  read_table(spark, base_dir, "loan_delinquency"))
    return split_stability(applications, read_table(spark, base_dir, "bureau_summary"))
