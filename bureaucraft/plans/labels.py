"""Early-default labels, useful bureau hits and labelled key tables.

Terms: DPD is days past due.  FPD30, FSPD30 and FSTPD30 mean 30 DPD on the
first instalment, one of the first two, or one of the first three.  A loan is
*observed* for a horizon k when at least k instalments are old enough to
judge (``obs_min_inst_def30 >= k``) and *defaulted* when its first 30-DPD
instalment (``min_inst_def30``) is within the horizon.  The bad rate is
defaulted / observed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.config import DEFAULT_CONFIG, DatasetConfig
from bureaucraft.functions import concat_key, day_of, loan_product, parse_iso_date
from bureaucraft.operators.frames import nulls_last, one_row_per_key
from bureaucraft.plans.contracts import BUSINESS_TYPE_SQL, CONTRACT_KEY, consumer_contract_rows, consumer_pairs, read_union
from bureaucraft.sources import read_table

LABEL_COLUMNS = [
    "obsFPD30", "defFPD30", "obs_fpd30_vol", "def_fpd30_vol",
    "obsFSPD30", "defFSPD30", "obsFSPD30_vol", "defFSPD30_vol",
    "obsFSTPD30", "defFSTPD30", "obsFSTPD30_vol", "defFSTPD30_vol",
]


def _true(cond: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def horizon_conditions(o: Column | None = None, m: Column | None = None) -> dict[str, Column]:
    """Per-row observed/defaulted predicates of the 30-DPD measures.

    FPD30 default is deliberately not gated on observation; FSPD30 and FSTPD30
    defaults are.
    """
    o = F.col("obs_min_inst_def30") if o is None else o
    m = F.col("min_inst_def30") if m is None else m
    return {
        "obsFPD30": _true(o >= 1),
        "defFPD30": _true(m == 1),
        "obsFSPD30": _true(o >= 2),
        "defFSPD30": _true((o >= 2) & m.isin(1, 2)),
        "obsFSTPD30": _true(o >= 3),
        "defFSTPD30": _true((o >= 3) & m.isin(1, 2, 3)),
    }


def default_labels(delinquency: DataFrame, loans: DataFrame) -> DataFrame:
    """Twelve label measures per ``loanAccountNumber`` of the delinquency table.

    Counts sum over every delinquency row of the loan (repeats included).  A
    volume is the count times the loan's largest disbursed amount.  A loan without
    an amount has the volume 0, or NULL if all its rows qualify.  The amount lookup is aggregated to one row per loan before the join.
    """
    conds = horizon_conditions()
    counts = delinquency.groupBy("loanAccountNumber").agg(
        *[F.sum(F.when(c, 1).otherwise(0)).cast("bigint").alias(n) for n, c in conds.items()], F.count(F.lit(1)).alias("__rows")
    )
    amounts = (loans.where(F.col("loanAccountNumber").isNotNull())
               .groupBy("loanAccountNumber").agg(F.max("disbursedloanamount").alias("__amount")))
    joined = counts.join(amounts, "loanAccountNumber", "left")

    def vol(count_col: str) -> Column:
        c = F.col(count_col)
        return F.when(c == F.col("__rows"), c * F.col("__amount")).otherwise(c * F.coalesce("__amount", F.lit(0))).cast("decimal(38,2)")

    return joined.select(
        "loanAccountNumber",
        "obsFPD30", "defFPD30", vol("obsFPD30").alias("obs_fpd30_vol"), vol("defFPD30").alias("def_fpd30_vol"),
        "obsFSPD30", "defFSPD30", vol("obsFSPD30").alias("obsFSPD30_vol"), vol("defFSPD30").alias("defFSPD30_vol"),
        "obsFSTPD30", "defFSTPD30", vol("obsFSTPD30").alias("obsFSTPD30_vol"),
        vol("defFSTPD30").alias("defFSTPD30_vol"),
    )


def time_split(day: Column, cfg: DatasetConfig = DEFAULT_CONFIG) -> Column:
    """Train_Validation up to the train end, Test up to the test end, else Other (NULL too)."""
    return (F.when(day <= F.lit(cfg.train_end).cast("date"), cfg.split_names[0])
            .when(day <= F.lit(cfg.test_end).cast("date"), cfg.split_names[1])
            .otherwise(cfg.split_names[2]))


def useful_hit_flags(loans: DataFrame, granted: DataFrame) -> DataFrame:
    """1 per (application, bureau request) pair when a contract started before the terms day.

    Both sides are reduced to one row per pair first (earliest readable
    contract start, latest terms day), so the join is one-to-one.
    """
    pair = ["digitalLoanAccountId", "crifApplicationId"]
    starts = granted.groupBy(*pair).agg(F.min(parse_iso_date("ContractStartDate")).alias("__start"))
    terms = (loans.where(F.col("digitalLoanAccountId").isNotNull() & F.col("crifApplicationId").isNotNull())
             .groupBy(*pair).agg(F.max(day_of("termsAndConditionsSubmitDateTime")).alias("__terms")))
    return starts.join(terms, pair, "inner").select(
        *pair, F.coalesce((F.col("__start") < F.col("__terms")).cast("bigint"), F.lit(0)).alias("usefulHit"))


def useful_hit_cohort(loans: DataFrame, summary: DataFrame, granted: DataFrame,
                      delinquency: DataFrame) -> DataFrame:
    """Disbursed applications with accepted terms, a bureau summary and a useful hit; one row each."""
    pair = ["digitalLoanAccountId", "crifApplicationId"]
    hits = useful_hit_flags(loans, granted).where(F.col("usefulHit") == 1).select(*pair)
    with_summary = summary.select(*pair)
    candidates = (loans.where(F.col("disbursementDateTime").isNotNull()
                              & F.col("termsAndConditionsSubmitDateTime").isNotNull())
                  .join(with_summary, pair, "left_semi")
                  .join(hits, pair, "left_semi"))
    picked = one_row_per_key(
        candidates.select("digitalLoanAccountId", "customerId", "loanAccountNumber", "crifApplicationId",
                          "flagDisbursement", "disbursementDateTime", "termsAndConditionsSubmitDateTime",
                          loan_product().alias("LoanProduct")),
        ["digitalLoanAccountId"])
    labels = default_labels(delinquency, loans)
    return (picked.join(labels, "loanAccountNumber", "left")
            .select("digitalLoanAccountId", "customerId", "loanAccountNumber", "crifApplicationId",
                    F.lit(1).cast("bigint").alias("usefulHit"), "flagDisbursement", "disbursementDateTime",
                    "termsAndConditionsSubmitDateTime", "LoanProduct", *LABEL_COLUMNS))


def labelled_keys(loans: DataFrame, union: DataFrame, delinquency: DataFrame,
                  cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Disbursed target-product applications holding a consumer contract, with FSPD30 labels."""
    pair = ["digitalLoanAccountId", "crifApplicationId"]
    # Day bounds written as bare timestamp ranges so the Parquet scan can skip row groups.
    ts = F.col("disbursementDateTime")
    cand = (loans.where((ts >= F.lit(cfg.labelled_start).cast("timestamp_ntz"))
                        & (ts < F.lit(cfg.as_of).cast("timestamp_ntz")))
            .withColumn("LoanProduct", loan_product())
            .where(F.col("LoanProduct").isin(*cfg.products))
            .join(consumer_pairs(union), pair, "left_semi")
            .select("digitalLoanAccountId", "customerId", "loanAccountNumber", "crifApplicationId",
                    "flagDisbursement", "disbursementDateTime", "termsAndConditionsSubmitDateTime",
                    "LoanProduct"))
    labels = default_labels(delinquency, loans).select("loanAccountNumber", "obsFSPD30", "defFSPD30")
    joined = cand.join(labels, "loanAccountNumber", "inner")
    return one_row_per_key(joined, ["digitalLoanAccountId"]).select(
        "digitalLoanAccountId", "customerId", "loanAccountNumber", "crifApplicationId", "flagDisbursement",
        "disbursementDateTime", "termsAndConditionsSubmitDateTime", "LoanProduct", "obsFSPD30", "defFSPD30")


def labelled_contracts(loans: DataFrame, union: DataFrame, delinquency: DataFrame,
                       cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The labelled keys at contract grain: one row per consumer contract of each application.

    Which loan row an application gets depends on the loan alone, so it is chosen
    before the contracts are joined.
    """
    pair = ["digitalLoanAccountId", "crifApplicationId"]
    ts = F.col("disbursementDateTime")
    details = ["customerId", "loanAccountNumber", "flagDisbursement", "disbursementDateTime", "termsAndConditionsSubmitDateTime",
               "LoanProduct"]
    picked = (loans.where((ts >= F.lit(cfg.labelled_start).cast("timestamp_ntz")) & (ts < F.lit(cfg.as_of).cast("timestamp_ntz")))
              .withColumn("LoanProduct", loan_product())
              .groupBy(*pair).agg(F.min(nulls_last(details)).alias("loan"))
              .select(*pair, *[F.col(f"loan.{c}") for c in details])
              .where(F.col("LoanProduct").isin(*cfg.products)))
    contracts = consumer_contract_rows(union).select(*CONTRACT_KEY).distinct()
    labels = default_labels(delinquency, loans).select("loanAccountNumber", "obsFSPD30", "defFSPD30")
    return picked.join(labels, "loanAccountNumber").join(contracts, pair).select(
        concat_key(*CONTRACT_KEY).alias("uniquekey"), "digitalLoanAccountId", "customerId", "loanAccountNumber", "crifApplicationId",
        "flagDisbursement", "disbursementDateTime", "termsAndConditionsSubmitDateTime", "run_date", "CBContractCode", "LoanProduct",
        "obsFSPD30", "defFSPD30")


def customer_target(loans: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer and Quick product spelling: observed, and FSTPD30 default of a matured loan.

    A loan qualifies when its summed observed-three-instalments flag, scaled
    by how often the (customer, loan) pair is listed, is exactly 1; so a loan
    listed twice drops out.
    """
    q = loans.where((F.col("flagDisbursement") == 1)
                    & (F.col("disbursementDateTime") >= F.lit(cfg.target_start).cast("timestamp_ntz"))
                    & (F.upper("new_loan_type") == "QUICK"))
    defaulted = (F.col("obsTPD30") == 1) & ((F.col("defFPD30") == 1) | (F.col("defSPD30") == 1)
                                             | (F.col("defTPD30") == 1))
    per_loan = q.groupBy("customerId", "loanAccountNumber", "new_loan_type").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum("obsTPD30").alias("__obs"),
        F.sum(F.when(_true(defaulted), 1).otherwise(0)).alias("__def"),
    )
    k = per_loan.groupBy("customerId", "loanAccountNumber").agg(F.sum("__rows").alias("__k"))
    # NULL loan numbers form their own (customer, loan) group, so join null-safely.
    scored = per_loan.join(
        k, per_loan["customerId"].eqNullSafe(k["customerId"])
        & per_loan["loanAccountNumber"].eqNullSafe(k["loanAccountNumber"]), "inner",
    ).drop(k["customerId"]).drop(k["loanAccountNumber"])
    qualifying = scored.where(F.col("__k") * F.col("__obs") == 1)
    return qualifying.groupBy("customerId", "new_loan_type").agg(
        F.lit(1).cast("bigint").alias("obs"),
        F.max(F.when(F.col("__k") * F.col("__def") > 0, 1).otherwise(0)).cast("bigint").alias("fstpd30"),
    )


def application_outcomes(loans: DataFrame, delinquency: DataFrame) -> DataFrame:
    """Every application with its latest type, dates, statuses, flags and FSTPD30 outcome.

    Groups are (application, customer, loan number) with NULL as a value.
    Delinquency is reduced to one flag pair per loan before the join.
    """
    conds = horizon_conditions()
    dq = delinquency.groupBy("loanAccountNumber").agg(
        F.max(conds["defFSTPD30"].cast("int")).alias("__def"),
        F.max(conds["obsFSTPD30"].cast("int")).alias("__obs"))
    # Applications without a loan have nothing to look up; joined, they would all meet in one task.
    joined = (loans.where("loanAccountNumber IS NOT NULL").join(dq, "loanAccountNumber", "left")
              .unionByName(loans.where("loanAccountNumber IS NULL"), allowMissingColumns=True))
    keys = ["digitalLoanAccountId", "customerId", "loanAccountNumber"]
    has_loan = F.col("loanAccountNumber").isNotNull()
    out = joined.groupBy(*keys).agg(
        F.max("new_loan_type").alias("loan_type"),
        F.max(day_of("startApplyDateTime")).alias("Application_date"),
        F.max("loanPaidStatus").alias("loanPaidStatus"),
        F.max("applicationStatus").alias("applicationStatus"),
        F.max("flagApproval").alias("FlagApproved"),
        F.max("flagRejection").alias("FlagRejected"),
        F.coalesce(F.max(F.when(has_loan, F.col("__def"))), F.lit(0)).cast("bigint").alias("fstpd30"),
        F.coalesce(F.max(F.when(has_loan, F.col("__obs"))), F.lit(0)).cast("bigint").alias("obsfstpd30"),
    )
    return out.select(
        "digitalLoanAccountId",
        F.coalesce("customerId", F.lit(-1).cast("bigint")).alias("customerId"),
        F.coalesce("loanAccountNumber", F.lit("NA")).alias("loanAccountNumber"),
        "loan_type",
        F.coalesce("Application_date", F.lit("1677-09-21").cast("date")).alias("Application_date"),
        "loanPaidStatus", "applicationStatus", "FlagApproved", "FlagRejected", "fstpd30", "obsfstpd30")


def ever_dpd(snapshots: DataFrame, threshold: int = 30) -> DataFrame:
    """Loans whose highest days past due over all snapshots reached ``threshold``."""
    return (snapshots.groupBy("loanAccountNumber").agg(F.max("Max_ever_DPD").alias("maxeverdpd"))
            .where(F.col("maxeverdpd") >= threshold))


# Jobs over the input tables -------------------------------------------------

def build_default_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed/defaulted counts and volumes for FPD30, FSPD30 and FSTPD30 per loan."""
    return default_labels(read_table(spark, base_dir, "loan_delinquency"),
                          read_table(spark, base_dir, "loan_master"))


def build_useful_hit_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a bureau contract started before the day the loan terms were accepted, per application..."""
    return useful_hit_flags(read_table(spark, base_dir, "loan_master"),
                            read_table(spark, base_dir, "granted_contracts"))


def build_useful_hit_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disbursed applications with accepted terms, a summary and a useful hit, with product and labels."""
    return useful_hit_cohort(read_table(spark, base_dir, "loan_master"),
                             read_table(spark, base_dir, "bureau_summary"),
                             read_table(spark, base_dir, "granted_contracts"),
                             read_table(spark, base_dir, "loan_delinquency"))


def build_labelled_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per disbursed Quick/SIL-Instore application holding a consumer contract, with FSPD30 labels."""
    return labelled_keys(read_table(spark, base_dir, "loan_master"), read_union(spark, base_dir),
                         read_table(spark, base_dir, "loan_delinquency"))


def build_labelled_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per consumer contract of each disbursed Quick/SIL-Instore application, with FSPD30 labels."""
    return labelled_contracts(read_table(spark, base_dir, "loan_master"), read_union(spark, base_dir),
                              read_table(spark, base_dir, "loan_delinquency"))


def build_customer_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and Quick spelling: observed and FSTPD30 default of a matured loan."""
    return customer_target(read_table(spark, base_dir, "loan_master"))


def build_application_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every application with statuses, flags and its FSTPD30 outcome."""
    return application_outcomes(read_table(spark, base_dir, "loan_master"),
                                read_table(spark, base_dir, "loan_delinquency"))


def build_ever_dpd30_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans whose highest days past due reached 30."""
    return ever_dpd(read_table(spark, base_dir, "dpd_snapshots"), 30)


# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs above.

DEFAULT_LABELS_SQL = """
WITH amt AS (
  SELECT loanAccountNumber, max(disbursedloanamount) AS a
  FROM loan_master WHERE loanAccountNumber IS NOT NULL GROUP BY 1),
c AS (
  SELECT loanAccountNumber,
    CAST(sum(CASE WHEN obs_min_inst_def30 >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS obsFPD30,
    CAST(sum(CASE WHEN min_inst_def30 = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defFPD30,
    CAST(sum(CASE WHEN obs_min_inst_def30 >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS obsFSPD30,
    CAST(sum(CASE WHEN obs_min_inst_def30 >= 2 AND min_inst_def30 IN (1, 2) THEN 1 ELSE 0 END) AS BIGINT) AS defFSPD30,
    CAST(sum(CASE WHEN obs_min_inst_def30 >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS obsFSTPD30,
    CAST(sum(CASE WHEN obs_min_inst_def30 >= 3 AND min_inst_def30 IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS defFSTPD30,
    count(*) AS n
  FROM loan_delinquency GROUP BY 1)
SELECT c.loanAccountNumber,
  obsFPD30, defFPD30,
  CAST(CASE WHEN obsFPD30 < n THEN obsFPD30 * coalesce(a, 0) ELSE obsFPD30 * a END AS DECIMAL(38, 2)) AS obs_fpd30_vol,
  CAST(CASE WHEN defFPD30 < n THEN defFPD30 * coalesce(a, 0) ELSE defFPD30 * a END AS DECIMAL(38, 2)) AS def_fpd30_vol,
  obsFSPD30, defFSPD30,
  CAST(CASE WHEN obsFSPD30 < n THEN obsFSPD30 * coalesce(a, 0) ELSE obsFSPD30 * a END AS DECIMAL(38, 2)) AS obsFSPD30_vol,
  CAST(CASE WHEN defFSPD30 < n THEN defFSPD30 * coalesce(a, 0) ELSE defFSPD30 * a END AS DECIMAL(38, 2)) AS defFSPD30_vol,
  obsFSTPD30, defFSTPD30,
  CAST(CASE WHEN obsFSTPD30 < n THEN obsFSTPD30 * coalesce(a, 0) ELSE obsFSTPD30 * a END AS DECIMAL(38, 2)) AS obsFSTPD30_vol,
  CAST(CASE WHEN defFSTPD30 < n THEN defFSTPD30 * coalesce(a, 0) ELSE defFSTPD30 * a END AS DECIMAL(38, 2)) AS defFSTPD30_vol
FROM c LEFT JOIN amt ON c.loanAccountNumber = amt.loanAccountNumber
"""

USEFUL_HIT_FLAGS_SQL = """
SELECT l.digitalLoanAccountId, l.crifApplicationId,
  CAST(max(CASE WHEN CAST(TRY_STRPTIME(g.ContractStartDate, '%Y-%m-%d') AS DATE)
                     < CAST(l.termsAndConditionsSubmitDateTime AS DATE) THEN 1 ELSE 0 END) AS BIGINT) AS usefulHit
FROM loan_master l
JOIN granted_contracts g
  ON l.digitalLoanAccountId = g.digitalLoanAccountId AND l.crifApplicationId = g.crifApplicationId
GROUP BY 1, 2
"""

EVER_DPD30_SQL = """
SELECT loanAccountNumber, max(Max_ever_DPD) AS maxeverdpd
FROM dpd_snapshots GROUP BY 1 HAVING max(Max_ever_DPD) >= 30
"""

LABELLED_CONTRACTS_SQL = """
WITH l AS (
  SELECT *, CASE WHEN reloan_flag = 1 AND loantype <> 'FLEXUP' THEN 'Reloan' ELSE new_loan_type END AS LoanProduct
  FROM loan_master WHERE CAST(disbursementDateTime AS DATE) >= DATE '2022-10-11' AND CAST(disbursementDateTime AS DATE) < DATE '2024-08-01'),
b AS (""" + BUSINESS_TYPE_SQL + """),
held AS (
  SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode, RoleDesc, ContractTypeDesc, CreditPurposeDesc, ContractHistoryType
  FROM granted_contracts UNION ALL
  SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode, RoleDesc, ContractTypeDesc, NULL, NULL FROM notgranted_contracts),
kind AS (SELECT DISTINCT ContractTypeDesc, CreditPurposeDesc, ContractHistoryType, BusinessType FROM b),
c AS (
  SELECT DISTINCT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode FROM held JOIN kind
    ON held.ContractTypeDesc IS NOT DISTINCT FROM kind.ContractTypeDesc AND held.CreditPurposeDesc IS NOT DISTINCT FROM kind.CreditPurposeDesc
    AND held.ContractHistoryType IS NOT DISTINCT FROM kind.ContractHistoryType
  WHERE coalesce(held.ContractHistoryType, 'CreditCards') IN ('Installments', 'CreditCards')
    AND coalesce(RoleDesc, 'Borrower') IN ('Borrower', 'Co-Borrower') AND BusinessType IN ('B2C', 'Unknown')),
one AS (
  SELECT c.*, customerId, loanAccountNumber, flagDisbursement, disbursementDateTime, termsAndConditionsSubmitDateTime, LoanProduct
  FROM c JOIN l USING (digitalLoanAccountId, crifApplicationId)
  QUALIFY row_number() OVER (PARTITION BY digitalLoanAccountId, crifApplicationId, run_date, CBContractCode
    ORDER BY customerId NULLS LAST, loanAccountNumber NULLS LAST, flagDisbursement NULLS LAST, disbursementDateTime,
      termsAndConditionsSubmitDateTime NULLS LAST, LoanProduct NULLS LAST) = 1),
d AS (SELECT loanAccountNumber, obsFSPD30, defFSPD30 FROM (""" + DEFAULT_LABELS_SQL + """))
SELECT digitalLoanAccountId || crifApplicationId || CAST(run_date AS VARCHAR) || CBContractCode AS uniquekey,
  digitalLoanAccountId, customerId, one.loanAccountNumber, crifApplicationId, flagDisbursement, disbursementDateTime,
  termsAndConditionsSubmitDateTime, run_date, CBContractCode, LoanProduct, obsFSPD30, defFSPD30
FROM one JOIN d ON one.loanAccountNumber = d.loanAccountNumber WHERE LoanProduct IN ('Quick', 'SIL-Instore')
"""

APPLICATION_OUTCOMES_SQL = """
WITH d AS (
  SELECT loanAccountNumber,
    max(CASE WHEN obs_min_inst_def30 >= 3 AND min_inst_def30 IN (1, 2, 3) THEN 1 ELSE 0 END) AS f,
    max(CASE WHEN obs_min_inst_def30 >= 3 THEN 1 ELSE 0 END) AS o
  FROM loan_delinquency GROUP BY 1)
SELECT l.digitalLoanAccountId,
  coalesce(l.customerId, -1) AS customerId,
  coalesce(l.loanAccountNumber, 'NA') AS loanAccountNumber,
  max(l.new_loan_type) AS loan_type,
  coalesce(max(CAST(l.startApplyDateTime AS DATE)), DATE '1677-09-21') AS Application_date,
  max(l.loanPaidStatus) AS loanPaidStatus,
  max(l.applicationStatus) AS applicationStatus,
  max(l.flagApproval) AS FlagApproved,
  max(l.flagRejection) AS FlagRejected,
  CAST(coalesce(max(d.f), 0) AS BIGINT) AS fstpd30,
  CAST(coalesce(max(d.o), 0) AS BIGINT) AS obsfstpd30
FROM loan_master l LEFT JOIN d ON l.loanAccountNumber = d.loanAccountNumber
GROUP BY l.digitalLoanAccountId, l.customerId, l.loanAccountNumber
"""

CUSTOMER_TARGET_SQL = """
WITH q AS (
  SELECT * FROM loan_master
  WHERE flagDisbursement = 1 AND CAST(disbursementDateTime AS DATE) >= DATE '2023-01-01'
    AND upper(new_loan_type) = 'QUICK'),
k AS (SELECT customerId, loanAccountNumber, count(*) AS k FROM q GROUP BY ALL),
g AS (
  SELECT q.customerId, q.loanAccountNumber, q.new_loan_type,
    sum(q.obsTPD30) AS s,
    sum(CASE WHEN q.obsTPD30 = 1 AND (q.defFPD30 = 1 OR q.defSPD30 = 1 OR q.defTPD30 = 1) THEN 1 ELSE 0 END) AS f
  FROM q GROUP BY ALL)
SELECT g.customerId, g.new_loan_type, CAST(1 AS BIGINT) AS obs,
  CAST(max(CASE WHEN k.k * g.f > 0 THEN 1 ELSE 0 END) AS BIGINT) AS fstpd30
FROM g JOIN k ON g.customerId IS NOT DISTINCT FROM k.customerId
             AND g.loanAccountNumber IS NOT DISTINCT FROM k.loanAccountNumber
WHERE k.k * g.s = 1
GROUP BY 1, 2
"""
