"""Day-by-day refresh of the modelling dataset that can stop and resume.

Each application is assigned to the first disbursement day of its candidate loan
rows.  For every day a fingerprint covers all input rows of its applications:
loans, contracts, employment, names and delinquency.  A run rebuilds the days whose
fingerprint is new or has changed, a chunk of days per Spark job, into a folder of
its own, and then records the chunk.  All inputs are read once, however many chunks there are.  Readers take each day from the folder that
was recorded last, so the table always equals a full rebuild over the days done,
also when inputs change, applications move to another day, or a run stops midway.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bureaucraft.config import DEFAULT_CONFIG, DatasetConfig
from bureaucraft.functions import day_of
from bureaucraft.plans.contracts import read_union
from bureaucraft.plans.datasets import modelling_dataset
from bureaucraft.session import new_run_folder, store_rows
from bureaucraft.sources import read_table, read_tables

DAY = "refresh_day"


def application_days(loans: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    ts = F.col("disbursementDateTime")
    cand = loans.where((ts >= F.lit(cfg.start_date).cast("timestamp_ntz")) & (ts < F.lit(cfg.as_of).cast("timestamp_ntz")))
    return cand.groupBy("digitalLoanAccountId").agg(F.min(day_of(ts)).alias(DAY))


def day_prints(app_days: DataFrame, loans: DataFrame, by_application: list[DataFrame], details: DataFrame,
               delinquency: DataFrame) -> DataFrame:
    """(day, print): a digest of all input rows that a day's applications use, whatever the row order."""
    def digest(df: DataFrame, *keys: str) -> DataFrame:
        whole = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
        return df.select(*[F.col(k) for k in keys], whole.alias("h")).groupBy(*keys).agg(F.sum("h").alias("h"))

    apps = loans.select("digitalLoanAccountId", "loanAccountNumber", F.col("customerId").cast("string").alias("customer")).distinct()
    names = details.withColumn("customer", F.col("custId").try_cast("decimal(38,0)").cast("string"))
    parts = [digest(df, "digitalLoanAccountId") for df in [loans, *by_application]]
    for df, key in ((names, "customer"), (delinquency, "loanAccountNumber")):
        parts.append(apps.select("digitalLoanAccountId", key).distinct().join(digest(df, key), key).select("digitalLoanAccountId", "h"))
    used = parts[0].withColumn("part", F.lit(0))
    for i, part in enumerate(parts[1:], 1):
        used = used.unionByName(part.withColumn("part", F.lit(i)))
    mixed = F.xxhash64("digitalLoanAccountId", "part", "h").cast("decimal(38,0)")
    return (app_days.join(used, "digitalLoanAccountId").groupBy(F.col(DAY).cast("string").alias("day"))
            .agg(F.sum(mixed).cast("string").alias("print")))


def recorded_days(spark: SparkSession, table_path: str) -> dict[str, tuple[str, str]]:
    """(fingerprint, run) recorded last for each day; a table without records has none."""
    try:
        marks = spark.read.schema("day string, print string, run string, at bigint").json(f"{table_path}/_refresh_done")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    last = marks.groupBy("day").agg(F.max_by(F.struct("print", "run"), "at").alias("mark"))
    return {r["day"]: (r["mark"]["print"], r["mark"]["run"]) for r in last.collect()}


def refresh(spark: SparkSession, base_dir: str, table_path: str, days_per_job: int = 92,
            max_jobs: int | None = None, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Builds new and changed days below ``table_path``; ``max_jobs`` stops early (a later call resumes)."""
    loans = read_table(spark, base_dir, "loan_master")
    app_days = application_days(loans, cfg)
    granted, refused, employment, details, delinquency = read_tables(
        spark, base_dir, "granted_contracts", "notgranted_contracts", "employment_records", "customer_details", "loan_delinquency")
    # The calendar is small (one row per day) and drives the chunking.
    prints = day_prints(app_days, loans, [granted, refused, employment], details, delinquency)
    current = {r["day"]: r["print"] for r in prints.collect()}
    done = recorded_days(spark, table_path)
    pending = sorted(day for day, value in current.items() if done.get(day, ("",))[0] != value)
    chunks = [pending[i:i + days_per_job] for i in range(0, len(pending), days_per_job)]
    chunks = chunks[:max_jobs]
    schema = None
    if chunks:
        # One pass deals the wide inputs out by chunk, so each job reads only its own share.
        numbers = spark.createDataFrame([(day, i) for i, chunk in enumerate(chunks) for day in chunk], "day string, chunk int")
        apps = (app_days.join(F.broadcast(numbers.withColumn(DAY, F.col("day").cast("date"))), DAY)
                .select("digitalLoanAccountId", DAY, "chunk"))
        tags = apps.select("digitalLoanAccountId", "chunk")
        dealt = [store_rows(df.join(tags, "digitalLoanAccountId").select(*df.columns, "chunk"), "refresh_inputs", "chunk")
                 for df in (loans, read_union(spark, base_dir), employment)]
    for i, chunk in enumerate(chunks):
        own_loans, own_union, own_employment = [df.where(F.col("chunk") == i).drop("chunk") for df in dealt]
        rows = modelling_dataset(own_loans, own_union, own_employment, details, delinquency, cfg,
                                 per_application=apps.where(F.col("chunk") == i).drop("chunk"))
        rows = rows.select("digitalLoanAccountId", *[c for c in rows.columns if c != "digitalLoanAccountId"])
        run = uuid.uuid4().hex
        rows.write.parquet(f"{table_path}/run={run}")
        schema = rows.schema
        marks = [(day, current[day], run, time.time_ns()) for day in chunk]
        spark.createDataFrame(marks, "day string, print string, run string, at bigint").coalesce(1).write.mode("append").json(
            f"{table_path}/_refresh_done")
    valid = [(run, day) for day, (_, run) in recorded_days(spark, table_path).items() if day in current]
    table = spark.read.parquet(table_path) if schema is None else spark.read.schema(schema.add("run", "string")).parquet(table_path)
    days = spark.createDataFrame(valid, "run string, day string").select("run", F.col("day").cast("date").alias(DAY))
    return table.join(days, ["run", DAY], "left_semi").drop("run")


def build_daily_dataset_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the refresh into a new folder in two sittings (stop after one job, then resume)."""
    path = new_run_folder(spark, "daily_refresh") + "/table"
    refresh(spark, base_dir, path, max_jobs=1)
    return refresh(spark, base_dir, path)
