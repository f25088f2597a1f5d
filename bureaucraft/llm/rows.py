"""Row helpers shared by the text operators: stored stages and running totals without a one-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaucraft.session import new_run_folder

BUCKET_BITS = 12  # a group's rows are numbered in 4,096 parts


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and continues from the files.

    Later steps then read single columns of the stage, and a lost executor does
    not force a recompute from the raw tables.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_bucket(hashed: Column) -> Column:
    """The top bits of a 64-bit hash: buckets in ascending order hold ascending hashes."""
    return F.shiftright(hashed, 64 - BUCKET_BITS)


def running_total(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], amount: Column | int = 1,
                  into: str = "total_before") -> DataFrame:
    """Adds the sum of ``amount`` over the rows of the same group that come before each row.

    Rows of a group are ordered by ``bucket``, then ``order``.  A window runs
    inside each (group, bucket) only; the totals of whole buckets are summed
    from one row per bucket, so a group of any size is spread over many tasks.
    Group and bucket columns must not be null.  With ``amount`` 1 the result is
    a gapless number from 0.
    """
    keys = [*group, bucket]
    value = F.lit(amount) if isinstance(amount, int) else amount
    whole = df.groupBy(*keys).agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select(*keys, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__base"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(whole, keys)
            .withColumn(into, (F.col("__base") + F.coalesce(F.sum(value).over(inside), F.lit(0))).cast("bigint"))
            .drop("__base"))
