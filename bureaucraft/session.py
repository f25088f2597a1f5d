"""Spark session settings and shared storage locations.

Jobs never invent storage locations of their own on a cluster: durable
intermediate state (stream checkpoints, materialised stages, incremental
tables) goes below the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: ANSI SQL, UTC wall-clock timestamps,
# adaptive execution for join strategy, partition coalescing and skew splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stored stages written by checkpoint() are removed by Spark once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "bureaucraft", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Also registers it with the SparkContext so ``DataFrame.checkpoint()`` works.
    Raises when the setting is missing: a machine-local fallback would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
    else:
        root = sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] == "local":
        # A single-machine session (tests, notebooks) without the setting gets a fresh scratch folder.
        root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/bureaucraft/{purpose}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])


def materialize(df):
    """Writes ``df`` to the shared checkpoint folder and continues from the written copy.

    Used after wide pivots: later steps (fitting bins, stacking columns) then
    scan the stored matrix instead of re-planning and recomputing the pivot
    for every reference, and a lost executor does not force a recompute from
    the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df, purpose: str, *partition_by: str):
    """Writes ``df`` as Parquet to a fresh run folder and continues from the written copy.

    Columns in ``partition_by`` must come last; a filter on them reads only their files.
    For long tables of repeating text, which take a fraction of the space that
    ``materialize`` needs.  The folder stays until the checkpoint root is cleared.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
