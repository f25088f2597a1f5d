"""Streaming versions of enquiry features, DPD alerts and contract classification.

Each job reads a table folder as a file stream, keeps its place in the stream's
checkpoint (so a restarted query resumes without loss or double counting) and
writes through an idempotent sink.  What earlier batches found is read back from
Parquet tables instead of Spark's state stores: every task over those reports on
all of them, so what reaches the driver would grow with the square of their number.
The ``build_*`` functions drain everything available (``availableNow``) and return
the resulting table; the ``start_*`` functions can also leave the query running.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bureaucraft.functions import parse_whole
from bureaucraft.plans.contracts import consumer_contract_rows, contract_union
from bureaucraft.session import new_run_folder
from bureaucraft.sources.tables import table_path
from bureaucraft.streaming.upsert import VERSION, all_versions, latest_rows, upsert

ROW_DIGEST = "row_digest"


def stream_table(spark: SparkSession, base_dir: str, name: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A table read as a stream of its files, in file order, with the table's own schema.

    A micro-batch takes files up to ``bytes_per_trigger``, and one at least.  Every
    batch visits what earlier ones found, so its cost must not come once per small file.
    A table may be a single Parquet file or a folder of part files; a single
    file is watched through its folder with a file-name filter.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def enquiry_stream_aggregate(summary: DataFrame) -> DataFrame:
    """Per customer: distinct enquiries, first/last pull day, highest and latest readable score.

    Repeated rows are removed by request id (rows sharing a request id are
    copies), so their replay changes nothing.
    """
    rows = (summary.select("customerId", "crifApplicationId", "run_date",
                           parse_whole("ScoreRaw").alias("score"))
            .dropDuplicates(["crifApplicationId"]))
    return rows.groupBy("customerId").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_enquiries"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"),
        F.max("score").alias("max_score"),
        F.max(F.struct("run_date", "crifApplicationId", "score")).alias("__latest"),
    ).select("customerId", "n_enquiries", "first_run_date", "last_run_date", "max_score",
             F.col("__latest.score").alias("latest_score"))


def dpd_alert_aggregate(snapshots: DataFrame, threshold: int = 30) -> DataFrame:
    """Per loan: earliest snapshot day with DPD at or over ``threshold`` and the highest DPD."""
    return snapshots.groupBy("loanAccountNumber").agg(
        F.min(F.when(F.col("Max_ever_DPD") >= threshold, F.col("snapshot_date"))).alias("first_breach_date"),
        F.max("Max_ever_DPD").alias("max_dpd"))


def contract_key() -> F.Column:
    """The bureau contract code, or the reporting provider and its contract number when the code is missing."""
    return F.coalesce(F.col("CBContractCode"),
                      F.concat(F.lit("provider:"), F.col("ProviderCodeEncrypted"), F.lit(":"),
                               F.col("ProviderContractNo")))


def latest_contract_state(contracts: DataFrame) -> DataFrame:
    """Per (customer, contract) the most recent report: latest enquiry day, then latest update."""
    keyed = contracts.withColumn("contract_key", contract_key())
    rest = [c for c in contracts.columns if c != "customerId"]
    latest = F.max(F.struct(F.col("run_date").alias("__r"), F.col("LastUpdateDate").alias("__u"),
                            *[F.col(c) for c in rest]))
    return keyed.groupBy("customerId", "contract_key").agg(latest.alias("__s")).select(
        "customerId", "contract_key", *[F.col(f"__s.{c}").alias(c) for c in rest])


def merged_alerts(changed: DataFrame, path: str) -> DataFrame:
    """The alerts of a micro-batch, each merged with what the table at ``path`` says of its loan."""
    known = all_versions(changed.sparkSession, path)
    if known is None:
        return changed
    both = changed.withColumn("__changed", F.lit(True)).unionByName(known.drop(VERSION).withColumn("__changed", F.lit(False)))
    return (both.groupBy("loanAccountNumber")
            .agg(F.min("first_breach_date").alias("first_breach_date"), F.max("max_dpd").alias("max_dpd"),
                 F.max("__changed").alias("__changed"))
            .where("__changed").drop("__changed"))


def _run_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_enquiry_stream_features(spark: SparkSession, base_dir: str, out_path: str, checkpoint: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Writes new features of every customer with rows in a micro-batch.

    The requests seen so far are kept in a table inside the checkpoint folder.
    """
    requests = f"{checkpoint}/requests"

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.dropDuplicates(["crifApplicationId"]), requests, batch_id)
        seen = all_versions(batch.sparkSession, requests)
        changed = seen.where(F.col(VERSION) == batch_id).select(F.col("customerId").alias("__changed")).distinct()
        features = enquiry_stream_aggregate(seen)
        upsert(features.join(changed, F.col("customerId").eqNullSafe(F.col("__changed")), "left_semi"), out_path, batch_id)

    rows = stream_table(spark, base_dir, "bureau_summary").select("customerId", "crifApplicationId", "run_date", "ScoreRaw")
    return _run_batches(rows, write, checkpoint, available_now)


def start_dpd_stream_alerts(spark: SparkSession, base_dir: str, out_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Writes the whole alert of every loan that reached 30 days past due in a micro-batch.

    The highest DPD of such a loan is always in a row over the threshold, so the alerts
    themselves say all that later batches need; late rows can move the first breach.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = dpd_alert_aggregate(batch).where(F.col("first_breach_date").isNotNull())
        upsert(merged_alerts(changed, out_path), out_path, batch_id)

    return _run_batches(stream_table(spark, base_dir, "dpd_snapshots"), write, checkpoint, available_now)


def start_contract_state_upsert(spark: SparkSession, base_dir: str, out_path: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Appends each micro-batch's most recent report of every contract.

    The table itself is the state: ``latest_reports`` takes the most recent report over
    all batches, so late rows and replayed batches change nothing that they should not.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(latest_contract_state(batch), out_path, batch_id)

    return _run_batches(stream_table(spark, base_dir, "granted_contracts"), write, checkpoint, available_now)


def latest_reports(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every contract in a table kept by ``start_contract_state_upsert``."""
    return latest_contract_state(spark.read.parquet(path).drop("contract_key", VERSION))


def start_contract_stream_classification(spark: SparkSession, base_dir: str, out_path: str, checkpoint: str,
                                         available_now: bool = True) -> StreamingQuery:
    """Classifies arriving contracts and appends each distinct consumer contract once.

    Every row is written with a SHA-256 digest of its values, by which later batches
    know it; they read the digests only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = consumer_contract_rows(batch)
        digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in rows.columns])), 256))
        # Dealt out by digest first, the wide rows are where both steps need them.
        fresh = rows.withColumn(ROW_DIGEST, digest).repartition(ROW_DIGEST).distinct()
        known = all_versions(batch.sparkSession, out_path)
        if known is not None:
            fresh = fresh.join(known.select(ROW_DIGEST), ROW_DIGEST, "left_anti")
        upsert(fresh, out_path, batch_id)

    union = contract_union(stream_table(spark, base_dir, "granted_contracts"),
                           stream_table(spark, base_dir, "notgranted_contracts"))
    return _run_batches(union, write, checkpoint, available_now)


def _drain(start, spark: SparkSession, base_dir: str, purpose: str, read: Callable[[str], DataFrame]) -> DataFrame:
    folder = new_run_folder(spark, purpose)
    out_path, checkpoint = f"{folder}/table", f"{folder}/checkpoint"
    query = start(spark, base_dir, out_path, checkpoint)
    query.awaitTermination()
    return read(out_path)


def build_enquiry_stream_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams all bureau summaries into a table of enquiry features per customer."""
    return _drain(start_enquiry_stream_features, spark, base_dir, "enquiry_stream",
                  lambda path: latest_rows(spark, path, ["customerId"]))


def build_dpd_stream_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams all snapshots into a table of loans that reached 30 days past due."""
    return _drain(start_dpd_stream_alerts, spark, base_dir, "dpd_alerts",
                  lambda path: latest_rows(spark, path, ["loanAccountNumber"]))


def build_contract_state_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams all granted contracts into a table of each contract's latest report."""
    return _drain(start_contract_state_upsert, spark, base_dir, "contract_state", lambda path: latest_reports(spark, path))


def build_contract_stream_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams all contracts into a table of distinct, classified consumer contracts."""
    return _drain(start_contract_stream_classification, spark, base_dir, "contract_stream",
                  lambda path: spark.read.parquet(path).drop(VERSION, ROW_DIGEST))
