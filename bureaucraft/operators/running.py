"""Running totals over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bureaucraft.session import materialize


def running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """Adds ``{amount}_before``: the sum over the rows of the same group that come earlier by ``order``.

    Rows are placed in ranges of the order and stored.  A window runs inside each
    range only; what lies in earlier ranges comes from one total per group and range.
    So no task sees a whole group.  Group columns must not be null, and rows of a
    group must differ in ``order``.
    """
    ranged = materialize(df.repartitionByRange(*groups, *order).withColumn("__part", F.spark_partition_id()))
    totals = ranged.groupBy(*groups, "__part").agg(*[F.sum(a).alias(a) for a in amounts])
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*groups, "__part", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"__{a}") for a in amounts])
    inside = Window.partitionBy(*groups, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = [(F.col(f"__{a}") + F.coalesce(F.sum(a).over(inside), F.lit(0))).alias(f"{a}_before") for a in amounts]
    return ranged.join(base, [*groups, "__part"]).select(*df.columns, *sums)
