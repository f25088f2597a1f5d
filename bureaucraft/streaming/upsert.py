"""Keyed upserts into a Parquet table, for use from ``foreachBatch``.

A micro-batch carries the new full row of every key it changed.  It is appended
as a version of its own, so a batch costs only its own rows and no file is ever
rewritten: a crash at any point leaves all earlier versions whole.  Readers take
each key's row from the latest version that has it.  A batch that is replayed
after a failure adds the same rows again, which changes nothing.

Old versions stay until the table is written anew elsewhere from ``latest_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def all_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of every version of the table; None if there is no table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def last_version(spark: SparkSession, path: str) -> int:
    """The number of the table's latest version; -1 if there is no table."""
    rows = all_versions(spark, path)
    last = None if rows is None else rows.agg(F.max(VERSION)).first()[0]
    return -1 if last is None else last


def upsert(batch: DataFrame, path: str, version: int | None = None) -> None:
    """Adds the changed rows to the table at ``path``; each key may occur once in the batch.

    Streams pass the number of the micro-batch as ``version``, so no clock decides
    which row is newer.  Without it the batch follows the latest version.
    """
    if version is None:
        version = last_version(batch.sparkSession, path) + 1
    batch.write.mode("append").parquet(f"{path}/{VERSION}={version}")


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The table's current rows: one per key, null being a value."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != VERSION]
    row = F.struct(*[F.col(f"`{c}`") for c in columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(row, VERSION).alias("__row")).select(*keys, "__row.*").select(*columns)
