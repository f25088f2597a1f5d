"""Weight of evidence (WoE) and information value (IV) of categorical features.

Two conventions are provided because both are in use:

* ``woe_iv``: WoE = ln(non-event share / event share), no smoothing; a zero
  share gives an infinite WoE and IV.  NULL feature values are not reported
  but their rows count in the totals.
* ``woe_iv_smoothed``: WoE = ln(event share / non-event share) with a zero
  count replaced by 0.5; NULL is a value of its own; many features are
  stacked into one long table and aggregated in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bureaucraft.functions import log_ratio, safe_divide
from bureaucraft.operators.frames import stack_columns


def woe_iv(df: DataFrame, feature: str, target: str) -> DataFrame:
    totals = df.agg(F.struct(F.sum(F.when(F.col(target) == 1, 1).otherwise(0)).alias("e"),
                             F.sum(F.when(F.col(target) == 0, 1).otherwise(0)).alias("n"))).scalar()
    per_value = (df.where(F.col(feature).isNotNull())
                 .groupBy(F.col(feature).cast("string").alias("value"))
                 .agg(F.sum(F.when(F.col(target) == 1, 1).otherwise(0)).cast("bigint").alias("events"),
                      F.sum(F.when(F.col(target) == 0, 1).otherwise(0)).cast("bigint").alias("non_events")))
    es = safe_divide(F.col("events"), totals["e"])
    ns = safe_divide(F.col("non_events"), totals["n"])
    out = per_value.select("value", "events", "non_events", es.alias("event_share"), ns.alias("non_event_share"))
    woe = log_ratio("non_event_share", "event_share")
    return out.withColumn("woe", woe).withColumn(
        "iv", (F.col("non_event_share") - F.col("event_share")) * F.col("woe"))


def woe_iv_smoothed(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    long = stack_columns(df, [target], features, name_col="feature", value_col="value")
    counts = long.groupBy("feature", "value").agg(
        F.sum(F.when(F.col(target) == 1, 1).otherwise(0)).alias("__e"),
        F.sum(F.when(F.col(target) == 0, 1).otherwise(0)).alias("__n"))
    totals = df.agg(F.struct(F.sum(F.when(F.col(target) == 1, 1).otherwise(0)).cast("double").alias("e"),
                             F.sum(F.when(F.col(target) == 0, 1).otherwise(0)).cast("double").alias("n"))).scalar()
    ev = F.when(F.col("__e") == 0, F.lit(0.5)).otherwise(F.col("__e").cast("double"))
    ne = F.when(F.col("__n") == 0, F.lit(0.5)).otherwise(F.col("__n").cast("double"))
    out = counts.select("feature", "value", ev.alias("events"), ne.alias("non_events"))
    out = out.withColumns({"event_share": safe_divide(F.col("events"), totals["e"]),
                           "non_event_share": safe_divide(F.col("non_events"), totals["n"])})
    out = out.withColumn("woe", F.ln(F.col("event_share") / F.col("non_event_share")))
    out = out.withColumn("iv", (F.col("event_share") - F.col("non_event_share")) * F.col("woe"))
    # One row per (feature, value): the window only spans the aggregated values of one feature.
    return out.withColumn("feature_iv", F.sum("iv").over(Window.partitionBy("feature")))
