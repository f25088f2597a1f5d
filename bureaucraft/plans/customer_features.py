"""Customer-level contract features from the granted bureau contracts.

* contract counts (distinct applications and contracts, closed / closed in
  advance / active rows started before the as-of day),
* credit-limit range,
* the count matrix of the Quick target population: the counts plus row counts
  per status, history type, contract type, role, overdue code and purpose,
* the binned matrix used for weight-of-evidence screening.

Category counts are computed in long form (one stacked aggregate) and widened
by a single pivot, never by one pass per category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaucraft.config import DEFAULT_CONFIG, DatasetConfig
from bureaucraft.functions import parse_iso_date, parse_whole, sanitize_name
from bureaucraft.operators.binning import (
    EQUAL_WIDTH_LABELS, equal_width_index, equal_width_label, fixed_bin, fixed_bin_sql,
)
from bureaucraft.operators.frames import pivot_wide
from bureaucraft.operators.woe import woe_iv, woe_iv_smoothed
from bureaucraft.plans.labels import customer_target
from bureaucraft.session import materialize
from bureaucraft.sources import read_table

COUNT_COLUMNS = ["cntloans", "loanincb", "closedcontract", "closedinadvancecontract", "Activecontract"]

# Category columns of the count matrix; NULL is counted under 'NA'.
MATRIX_CATEGORIES = ("ContractStatus", "ContractHistoryType", "ContractType", "Role", "OverdueDays",
                     "CreditPurpose")


def contract_counts(granted: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per text customerId: distinct applications and contracts, and phase row counts."""
    started = parse_iso_date("ContractStartDate") < F.lit(cfg.as_of).cast("date")

    def rows_in(phase: str) -> Column:
        return F.sum(F.when(F.coalesce(started, F.lit(False)) & (F.col("ContractPhaseDesc") == phase), 1)
                     .otherwise(0)).cast("bigint")

    return granted.groupBy("customerId").agg(
        F.count_distinct("digitalLoanAccountId").alias("cntloans"),
        F.count_distinct("CBContractCode").alias("loanincb"),
        rows_in("Closed").alias("closedcontract"),
        rows_in("Closed in advance").alias("closedinadvancecontract"),
        rows_in("Active").alias("Activecontract"),
    )


def credit_limits(granted: DataFrame) -> DataFrame:
    """Per text customerId: least and greatest credit limit, unreadable limits as 0."""
    limit = F.coalesce(parse_whole("CreditLimit"), F.lit(0).cast("bigint"))
    return granted.groupBy("customerId").agg(F.min(limit).alias("mincreditlimit"),
                                             F.max(limit).alias("maxcreditlimit"))


def category_counts(granted: DataFrame, categories=MATRIX_CATEGORIES) -> DataFrame:
    """Long form: (customerId text, feature name, rows) for each category value."""
    arr = F.array(*[F.concat(F.lit(f"{c}_"), F.coalesce(F.trim(c), F.lit("NA"))) for c in categories])
    return (granted.select("customerId", F.explode(arr).alias("feature"))
            .groupBy("customerId", "feature").agg(F.count(F.lit(1)).alias("n")))


def customer_count_matrix(target: DataFrame, granted: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The Quick target spine with contract counts, credit limits and category row counts (gaps 0).

    Bureau customer ids are text; they are matched to the numeric loan
    customer id by a lenient cast.  Only contracts of target customers enter
    the aggregates.
    """
    g = granted.withColumn("__cid", F.col("customerId").try_cast("decimal(38,0)").cast("bigint"))
    ids = target.select(F.col("customerId").alias("__cid")).distinct()
    g = g.join(ids, "__cid", "left_semi").drop("customerId").withColumnRenamed("__cid", "customerId")
    counts = contract_counts(g, cfg)
    limits = credit_limits(g)
    pivoted = pivot_wide(category_counts(g), ["customerId"], "feature", "n", clean=sanitize_name)
    out = (target.join(counts, "customerId", "left").join(limits, "customerId", "left")
           .join(pivoted, "customerId", "left"))
    feature_cols = [c for c in out.columns if c not in target.columns]
    return materialize(out.selectExpr(*[f"`{c}`" for c in target.columns],
                                      *[f"CAST(coalesce(`{c}`, 0) AS BIGINT) AS `{c}`" for c in feature_cols]))


def customer_binned_matrix(target: DataFrame, granted: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Binned customer matrix on the Quick target spine (without the target).

    Contract counts (gaps 0) go into five equal-width bins over the spine;
    category row counts go into the fixed count bins, with -1 for a customer
    without bureau rows; credit limits are kept as numbers.
    """
    matrix = customer_count_matrix(target, granted, cfg)
    has_bureau = (matrix.select("customerId").distinct().join(
        granted.select(F.col("customerId").try_cast("decimal(38,0)").cast("bigint").alias("customerId")).distinct(),
        "customerId", "left_semi").withColumn("__seen", F.lit(1)))
    m = matrix.join(has_bureau, "customerId", "left")
    category_cols = [c for c in matrix.columns
                     if c not in target.columns and c not in COUNT_COLUMNS
                     and c not in ("mincreditlimit", "maxcreditlimit")]
    stats = m.agg(F.struct(*[F.min(c).alias(f"lo_{c}") for c in COUNT_COLUMNS],
                           *[F.max(c).alias(f"hi_{c}") for c in COUNT_COLUMNS])).scalar()
    count_bins = [equal_width_label(equal_width_index(F.col(c), stats[f"lo_{c}"], stats[f"hi_{c}"]),
                                    EQUAL_WIDTH_LABELS).alias(f"{c}_bin") for c in COUNT_COLUMNS]
    # Dozens of category columns: their bin expressions are SQL text handed to the JVM in one call.
    cat_bins = [f"{fixed_bin_sql(f'IF(__seen IS NULL, -1, `{c}`)')} AS `{c}_bin`" for c in category_cols]
    with_counts = m.select("*", *count_bins)
    return materialize(with_counts.selectExpr(
        "customerId", "new_loan_type", *[f"`{c}_bin`" for c in COUNT_COLUMNS], *cat_bins,
        "mincreditlimit", "maxcreditlimit"))


def woe_screen(binned: DataFrame, target: DataFrame) -> DataFrame:
    """Smoothed WoE of every ``*_bin`` column against the Quick target, columns ranked by IV."""
    data = binned.join(target.select("customerId", "new_loan_type", "fstpd30"),
                       ["customerId", "new_loan_type"], "inner")
    bins = [c for c in binned.columns if c.endswith("_bin")]
    woe = woe_iv_smoothed(data, bins, "fstpd30")
    per_feature = woe.groupBy("feature").agg(F.max("feature_iv").alias("feature_iv"),
                                             F.count(F.lit(1)).alias("n_values"))
    # The ranking window spans one row per binned column, not the data.
    rank = F.row_number().over(Window.orderBy(F.desc("feature_iv"), "feature"))
    return per_feature.withColumn("rank", rank.cast("bigint")).select("rank", "feature", "feature_iv", "n_values")


# Jobs ----------------------------------------------------------------------

def build_customer_contract_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer counts, credit-limit range, binned active contracts."""
    return contract_counts(read_table(spark, base_dir, "granted_contracts"))


def build_customer_credit_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer counts, credit-limit range, binned active contracts."""
    return credit_limits(read_table(spark, base_dir, "granted_contracts"))


def build_fixed_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer counts, credit-limit range, binned active contracts."""
    counts = build_customer_contract_counts(spark, base_dir)
    return counts.select("customerId", "Activecontract", fixed_bin(F.col("Activecontract")).alias("Activecontract_bin"))


def read_count_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_count_matrix(customer_target(read_table(spark, base_dir, "loan_master")),
                                 read_table(spark, base_dir, "granted_contracts"))


def build_customer_count_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Quick target population with counts and category row counts, raw and binned."""
    return read_count_matrix(spark, base_dir)


def build_customer_binned_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Quick target population with counts and category row counts, raw and binned."""
    return customer_binned_matrix(customer_target(read_table(spark, base_dir, "loan_master")),
                                  read_table(spark, base_dir, "granted_contracts"))


def build_woe_iv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of evidence and information value, plain, smoothed and ranked by column."""
    m = read_count_matrix(spark, base_dir)
    return woe_iv(m.withColumn("Activecontract", fixed_bin(F.col("Activecontract"))), "Activecontract", "fstpd30")


def build_woe_iv_smoothed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of evidence and information value, plain, smoothed and ranked by column."""
    m = read_count_matrix(spark, base_dir)
    features = [c for c in m.columns if c not in ("customerId", "new_loan_type", "fstpd30")]
    return woe_iv_smoothed(m, features, "fstpd30")


def build_woe_iv_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of evidence and information value, plain, smoothed and ranked by column."""
    loans = read_table(spark, base_dir, "loan_master")
    target = customer_target(loans)
    return woe_screen(customer_binned_matrix(target, read_table(spark, base_dir, "granted_contracts")), target)


# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs above.

CUSTOMER_CONTRACT_COUNTS_SQL = """
SELECT customerId,
  count(DISTINCT digitalLoanAccountId) AS cntloans,
  count(DISTINCT CBContractCode) AS loanincb,
  CAST(sum(CASE WHEN CAST(TRY_STRPTIME(ContractStartDate, '%Y-%m-%d') AS DATE) < DATE '2024-08-01'
                 AND ContractPhaseDesc = 'Closed' THEN 1 ELSE 0 END) AS BIGINT) AS closedcontract,
  CAST(sum(CASE WHEN CAST(TRY_STRPTIME(ContractStartDate, '%Y-%m-%d') AS DATE) < DATE '2024-08-01'
                 AND ContractPhaseDesc = 'Closed in advance' THEN 1 ELSE 0 END) AS BIGINT) AS closedinadvancecontract,
  CAST(sum(CASE WHEN CAST(TRY_STRPTIME(ContractStartDate, '%Y-%m-%d') AS DATE) < DATE '2024-08-01'
                 AND ContractPhaseDesc = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS Activecontract
FROM granted_contracts GROUP BY 1
"""

CUSTOMER_CREDIT_LIMITS_SQL = """
SELECT customerId,
  min(coalesce(TRY_CAST(CreditLimit AS BIGINT), 0)) AS mincreditlimit,
  max(coalesce(TRY_CAST(CreditLimit AS BIGINT), 0)) AS maxcreditlimit
FROM granted_contracts GROUP BY 1
"""

FIXED_BINS_SQL = """
WITH c AS (
  SELECT customerId,
    CAST(sum(CASE WHEN CAST(TRY_STRPTIME(ContractStartDate, '%Y-%m-%d') AS DATE) < DATE '2024-08-01'
                   AND ContractPhaseDesc = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS Activecontract
  FROM granted_contracts GROUP BY 1)
SELECT customerId, Activecontract,
  CASE WHEN Activecontract < 0 THEN '-1' WHEN Activecontract < 1 THEN '0' WHEN Activecontract < 5 THEN '1-4'
       WHEN Activecontract < 7 THEN '5-7' ELSE '>7' END AS Activecontract_bin
FROM c
"""
