"""Loans and customers over time.

* flow rates between days-past-due buckets of consecutive snapshots,
* a forecast of the loans in each bucket from all moves so far,
* default curves by months on book of each disbursement month,
* the states that lenders reported for each bureau contract, and from when to when,
* each customer's bureau enquiries in order, with the change of one attribute,
* bureau features of a loan as they were known on its disbursement day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaucraft.functions import day_of, loan_product, month_diff, parse_iso_date, parse_whole
from bureaucraft.operators.frames import nulls_last
from bureaucraft.plans import rules
from bureaucraft.plans.labels import default_labels
from bureaucraft.sources import read_table, sql_query


def dpd_flow_rates(snapshots: DataFrame) -> DataFrame:
    """Moves between the buckets of a loan's consecutive snapshots, per month of the later one.

    Repeated snapshots count once.  ``flow_rate`` is the share of all moves that
    leave the same bucket in the same month.
    """
    in_order = Window.partitionBy("loanAccountNumber").orderBy("snapshot_date", "dpd_bucket")
    moves = (snapshots.distinct()
             .select(F.trunc(F.lead("snapshot_date").over(in_order), "month").alias("month"),
                     F.col("dpd_bucket").alias("from_bucket"), F.lead("dpd_bucket").over(in_order).alias("to_bucket"))
             .where("month IS NOT NULL"))
    counts = moves.groupBy("month", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("n_moves"))
    leaving = F.sum("n_moves").over(Window.partitionBy("month", "from_bucket"))
    return counts.withColumn("flow_rate", F.col("n_moves") / leaving)


def dpd_forecast(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Expected loans per days-past-due bucket for the coming months, if loans keep moving as they did.

    The start is every loan with a snapshot in the table's last month, in its latest
    bucket.  A bucket that no loan has moved from keeps its loans.  Only counts per
    bucket and pair of buckets are read back to compute the months.
    """
    moves = {(r["from_bucket"], r["to_bucket"]): r["n"] for r in
             dpd_flow_rates(snapshots).groupBy("from_bucket", "to_bucket").agg(F.sum("n_moves").alias("n")).collect()}
    last_month = snapshots.agg(F.trunc(F.max("snapshot_date"), "month")).scalar()
    latest = (snapshots.where(F.col("snapshot_date") >= last_month).groupBy("loanAccountNumber")
              .agg(F.max(F.struct("snapshot_date", "dpd_bucket"))["dpd_bucket"].alias("dpd_bucket")))
    start = {r["dpd_bucket"]: r["count"] for r in latest.groupBy("dpd_bucket").count().collect()}
    buckets = sorted(r[0] for r in snapshots.select("dpd_bucket").distinct().collect())
    leaving = {b: sum(n for (a, _), n in moves.items() if a == b) for b in buckets}
    loans, total, rows = {b: float(start.get(b, 0)) for b in buckets}, sum(start.values()), []
    for month in range(months + 1):
        rows += [(month, b, loans[b], loans[b] / total) for b in buckets]
        loans = {b: sum(loans[a] * (moves.get((a, b), 0) / leaving[a] if leaving[a] else float(a == b)) for a in buckets) for b in buckets}
    return snapshots.sparkSession.createDataFrame(rows, "months_ahead bigint, dpd_bucket string, expected_loans double, share double")


def contract_status_history(granted: DataFrame) -> DataFrame:
    """From when to when each bureau contract was reported in which phase and status.

    An enquiry day's report is the row updated last, then the first in order of phase
    and status.  A period ends where the next report differs; a state that returns
    begins a new one.  Blank statuses count as missing.  Repeated and late rows change
    nothing.
    """
    contract = ["customerId", "CBContractCode"]
    state = ["ContractPhaseDesc", "ContractStatusDesc"]
    rows = granted.where("CBContractCode IS NOT NULL").select(
        *contract, "run_date", "LastUpdateDate", "ContractPhaseDesc", F.nullif("ContractStatusDesc", F.lit("")).alias("ContractStatusDesc"))
    reports = (rows.groupBy(*contract, "run_date", "LastUpdateDate").agg(F.min(nulls_last(state)).alias("state"))
               .groupBy(*contract, "run_date").agg(F.max(F.struct("LastUpdateDate", "state"))["state"].alias("state"))
               .select(*contract, "run_date", *[F.col(f"state.{c}") for c in state]))
    in_order = Window.partitionBy(*contract).orderBy("run_date")
    now = F.struct(*state)
    begins = F.lag("run_date").over(in_order).isNull() | ~now.eqNullSafe(F.lag(now).over(in_order))
    periods = (reports.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order))
               .groupBy(*contract, "period", *state).agg(F.min("run_date").alias("valid_from"), F.count(F.lit(1)).alias("n_reports")))
    next_from = F.lead("valid_from").over(Window.partitionBy(*contract).orderBy("valid_from"))
    return periods.select(*contract, "valid_from", next_from.alias("valid_to"), *state,
                          rules.repayment_category().alias("Repaymentcategory"), "n_reports")


def vintage_default_curves(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Share of loans ever 30 days past due by months on book, per disbursement month and product.

    A loan counts up to the age of its last snapshot, so the number of loans never
    rises with age.  Each loan is reduced to its last age and the age of its first
    breach before the curves are drawn from counts of those pairs.
    """
    first = (loans.where("loanAccountNumber IS NOT NULL AND disbursementDateTime IS NOT NULL")
             .groupBy("loanAccountNumber")
             .agg(F.min(F.struct("disbursementDateTime", loan_product().alias("LoanProduct"))).alias("loan"))
             .select("loanAccountNumber", F.to_date(F.trunc("loan.disbursementDateTime", "month")).alias("vintage"), "loan.LoanProduct"))
    age = month_diff("snapshot_date", "vintage")
    lives = (snapshots.join(first, "loanAccountNumber").withColumn("age", age).where("age >= 0")
             .groupBy("loanAccountNumber", "vintage", "LoanProduct")
             .agg(F.max("age").alias("last_age"), F.min(F.when(F.col("Max_ever_DPD") >= 30, F.col("age"))).alias("breach_age")))
    kinds = lives.groupBy("vintage", "LoanProduct", "last_age", "breach_age").agg(F.count(F.lit(1)).alias("n"))
    curve = kinds.withColumn("months_on_book", F.explode(F.sequence(F.lit(0), "last_age")))
    return (curve.groupBy("vintage", "LoanProduct", F.col("months_on_book").cast("bigint").alias("months_on_book"))
            .agg(F.sum("n").alias("n_loans"),
                 F.sum(F.when(F.col("breach_age") <= F.col("months_on_book"), F.col("n")).otherwise(0)).alias("n_dpd30"))
            .withColumn("dpd30_rate", F.col("n_dpd30") / F.col("n_loans")))


# Takes the name of the followed column as the parameter :attribute.
ENQUIRY_TIMELINE = """
WITH enquiries AS (
  SELECT crifApplicationId, min(struct(customerId, run_date, CAST(IDENTIFIER(:attribute) AS STRING) AS text)) AS e
  FROM summary WHERE crifApplicationId IS NOT NULL GROUP BY crifApplicationId),
readings AS (
  SELECT e.customerId, crifApplicationId, e.run_date,
    coalesce(try_cast(e.text AS BIGINT), try_cast(round(try_cast(e.text AS DECIMAL(38, 6)), 0) AS BIGINT)) AS value
  FROM enquiries)
SELECT customerId, crifApplicationId, run_date,
  CAST(row_number() OVER past AS BIGINT) AS rank_oldest,
  count(*) OVER (PARTITION BY customerId) - row_number() OVER past + 1 AS rank_newest,
  value,
  CAST(datediff(run_date, lag(run_date) OVER past) AS BIGINT) AS days_since_previous,
  value - lag(value) OVER past AS change
FROM readings
WINDOW past AS (PARTITION BY customerId ORDER BY run_date, crifApplicationId)
"""


def enquiry_timeline(summary: DataFrame, attribute: str = "ScoreRaw") -> DataFrame:
    """Each customer's enquiries, ranked from both ends, with the change of ``attribute`` since the one before."""
    return sql_query(summary.sparkSession, ENQUIRY_TIMELINE, {"attribute": attribute}, {"summary": summary})


def bureau_states(granted: DataFrame) -> DataFrame:
    """What the bureau had reported on each customer after each enquiry day.

    A state holds from ``run_date`` until the day before ``next_date`` (null for the
    last).  Contract counts and balances describe the day's own report; the number of
    enquiries and the first contract start cover all reports so far.
    """
    rows = granted.where("run_date IS NOT NULL").select(
        F.col("customerId").try_cast("decimal(38,0)").cast("bigint").alias("customerId"), "run_date", "crifApplicationId",
        "CBContractCode", (F.col("ContractPhaseDesc") == "Active").cast("int").alias("active"),
        (rules.repayment_category() == "Bad").cast("int").alias("bad"),
        F.coalesce(parse_whole("OutstandingBalance"), F.lit(0)).alias("balance"), parse_iso_date("ContractStartDate").alias("start"),
    ).where("customerId IS NOT NULL")
    contracts = rows.groupBy("customerId", "run_date", "CBContractCode").agg(
        F.max("active").alias("active"), F.max("bad").alias("bad"), F.max("balance").alias("balance"), F.min("start").alias("start"))
    named = F.col("CBContractCode").isNotNull()
    days = contracts.groupBy("customerId", "run_date").agg(
        F.count("CBContractCode").alias("n_contracts"), F.sum(F.when(named, F.col("active"))).alias("n_active"),
        F.sum(F.when(named, F.col("bad"))).alias("n_bad"), F.sum(F.when(named, F.col("balance"))).alias("outstanding"),
        F.min("start").alias("start"))
    new = (rows.where("crifApplicationId IS NOT NULL").groupBy("customerId", "crifApplicationId").agg(F.min("run_date").alias("run_date"))
           .groupBy("customerId", "run_date").agg(F.count(F.lit(1)).alias("new_enquiries")))
    in_order = Window.partitionBy("customerId").orderBy("run_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(new, ["customerId", "run_date"], "left").select(
        "customerId", "run_date", F.lead("run_date").over(in_order).alias("next_date"),
        F.sum("new_enquiries").over(so_far).alias("n_enquiries"), "n_contracts", "n_active", "n_bad", "outstanding",
        F.min("start").over(so_far).alias("first_start"))


def point_in_time_features(loans: DataFrame, granted: DataFrame, delinquency: DataFrame) -> DataFrame:
    """Bureau features of each disbursed application from reports up to its disbursement day, with FSPD30 labels.

    Later reports change nothing.  Customers without a report get counts of 0.
    """
    order = ["disbursementDateTime", "loanAccountNumber", "customerId"]
    picked = (loans.where("digitalLoanAccountId IS NOT NULL AND disbursementDateTime IS NOT NULL")
              .groupBy("digitalLoanAccountId").agg(F.min(nulls_last(order)).alias("loan"))
              .select("digitalLoanAccountId", *[F.col(f"loan.{c}") for c in order]))
    states = bureau_states(granted).withColumnRenamed("customerId", "reported")
    day = day_of("disbursementDateTime")
    known = picked.join(states, (F.col("customerId") == F.col("reported")) & (F.col("run_date") <= day)
                        & (F.col("next_date").isNull() | (F.col("next_date") > day)), "left")
    labels = default_labels(delinquency, loans).select("loanAccountNumber", "obsFSPD30", "defFSPD30")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return known.join(labels, "loanAccountNumber", "left").select(
        "digitalLoanAccountId", "customerId", "loanAccountNumber", "disbursementDateTime", count("n_enquiries"),
        F.col("run_date").alias("last_enquiry"), count("n_contracts"), count("n_active"), count("n_bad"), count("outstanding"),
        "first_start", "obsFSPD30", "defFSPD30")


def build_dpd_flow_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly flow rates between the days-past-due buckets of all snapshots."""
    return dpd_flow_rates(read_table(spark, base_dir, "dpd_snapshots"))


def build_dpd_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected loans per days-past-due bucket over the next twelve months."""
    return dpd_forecast(read_table(spark, base_dir, "dpd_snapshots"))


def build_contract_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phases and statuses of all granted bureau contracts over time."""
    return contract_status_history(read_table(spark, base_dir, "granted_contracts"))


def build_vintage_default_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default curves of all disbursed loans by disbursement month and product."""
    return vintage_default_curves(read_table(spark, base_dir, "loan_master"), read_table(spark, base_dir, "dpd_snapshots"))


def build_enquiry_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """All bureau enquiries in order, with the change of the bureau score."""
    return enquiry_timeline(read_table(spark, base_dir, "bureau_summary"))


def build_point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leakage-free bureau features and labels of all disbursed applications."""
    return point_in_time_features(read_table(spark, base_dir, "loan_master"), read_table(spark, base_dir, "granted_contracts"),
                                  read_table(spark, base_dir, "loan_delinquency"))


# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs above.

DPD_FLOW_RATES_SQL = """
WITH s AS (SELECT DISTINCT * FROM dpd_snapshots),
p AS (
  SELECT dpd_bucket AS a, lead(dpd_bucket) OVER w AS b, lead(snapshot_date) OVER w AS d
  FROM s WINDOW w AS (PARTITION BY loanAccountNumber ORDER BY snapshot_date, dpd_bucket))
SELECT CAST(date_trunc('month', d) AS DATE) AS month, a AS from_bucket, b AS to_bucket, count(*) AS n_moves,
  count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('month', d), a) AS flow_rate
FROM p WHERE d IS NOT NULL GROUP BY date_trunc('month', d), a, b
"""

_CATEGORY_SQL = f"""
  CASE WHEN ContractPhaseDesc = 'Active' AND ContractStatusDesc IS NULL THEN 'Neutral'
    WHEN ContractPhaseDesc = 'Active' AND ContractStatusDesc IN ('Pre-Activated', 'Foreclosure') THEN 'Good'
    WHEN ContractPhaseDesc = 'Closed' AND ContractStatusDesc IS NULL THEN 'Good'
    WHEN ContractPhaseDesc = 'Closed in advance' AND coalesce(ContractStatusDesc, 'Foreclosure') = 'Foreclosure' THEN 'Good'
    WHEN ContractStatusDesc IN ({", ".join("'" + s.replace("'", "''") + "'" for s in rules.NEUTRAL_STATUSES)}) THEN 'Neutral'
    WHEN ContractStatusDesc IN ({", ".join("'" + s.replace("'", "''") + "'" for s in rules.BAD_STATUSES)}) THEN 'Bad'
    ELSE 'Unknown' END"""

CONTRACT_STATUS_HISTORY_SQL = f"""
WITH r AS (
  SELECT customerId, CBContractCode, run_date, ContractPhaseDesc, nullif(ContractStatusDesc, '') AS ContractStatusDesc
  FROM granted_contracts WHERE CBContractCode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerId, CBContractCode, run_date
    ORDER BY LastUpdateDate DESC NULLS LAST, ContractPhaseDesc NULLS LAST, nullif(ContractStatusDesc, '') NULLS LAST) = 1),
b AS (
  SELECT *, lag(run_date) OVER w IS NULL OR ContractPhaseDesc IS DISTINCT FROM lag(ContractPhaseDesc) OVER w
    OR ContractStatusDesc IS DISTINCT FROM lag(ContractStatusDesc) OVER w AS begins
  FROM r WINDOW w AS (PARTITION BY customerId, CBContractCode ORDER BY run_date)),
p AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customerId, CBContractCode ORDER BY run_date) AS period FROM b)
SELECT customerId, CBContractCode, min(run_date) AS valid_from,
  lead(min(run_date)) OVER (PARTITION BY customerId, CBContractCode ORDER BY period) AS valid_to,
  ContractPhaseDesc, ContractStatusDesc, {_CATEGORY_SQL} AS Repaymentcategory, count(*) AS n_reports
FROM p GROUP BY customerId, CBContractCode, period, ContractPhaseDesc, ContractStatusDesc
"""

_PRODUCT_SQL = "CASE WHEN reloan_flag = 1 AND loantype <> 'FLEXUP' THEN 'Reloan' ELSE new_loan_type END"

VINTAGE_DEFAULT_CURVES_SQL = f"""
WITH l AS (
  SELECT loanAccountNumber, CAST(date_trunc('month', disbursementDateTime) AS DATE) AS vintage, {_PRODUCT_SQL} AS LoanProduct
  FROM loan_master WHERE loanAccountNumber IS NOT NULL AND disbursementDateTime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loanAccountNumber ORDER BY disbursementDateTime, {_PRODUCT_SQL}) = 1),
s AS (
  SELECT l.*, date_diff('month', vintage, snapshot_date) AS age, Max_ever_DPD AS dpd
  FROM l JOIN dpd_snapshots USING (loanAccountNumber) WHERE date_diff('month', vintage, snapshot_date) >= 0),
m AS (SELECT vintage, LoanProduct, unnest(range(max(age) + 1)) AS m FROM s GROUP BY 1, 2)
SELECT m.vintage, m.LoanProduct, m AS months_on_book,
  count(DISTINCT CASE WHEN age >= m THEN loanAccountNumber END) AS n_loans,
  count(DISTINCT CASE WHEN age <= m AND dpd >= 30 AND last_age >= m THEN loanAccountNumber END) AS n_dpd30,
  n_dpd30 / n_loans AS dpd30_rate
FROM m JOIN (SELECT *, max(age) OVER (PARTITION BY loanAccountNumber) AS last_age FROM s) s
  ON m.vintage = s.vintage AND m.LoanProduct IS NOT DISTINCT FROM s.LoanProduct
GROUP BY 1, 2, 3
"""

ENQUIRY_TIMELINE_SQL = """
WITH e AS (
  SELECT DISTINCT customerId, crifApplicationId, run_date, TRY_CAST(ScoreRaw AS BIGINT) AS value FROM bureau_summary)
SELECT customerId, crifApplicationId, run_date,
  row_number() OVER (PARTITION BY customerId ORDER BY run_date, crifApplicationId) AS rank_oldest,
  row_number() OVER (PARTITION BY customerId ORDER BY run_date DESC, crifApplicationId DESC) AS rank_newest,
  value,
  date_diff('day', lag(run_date) OVER (PARTITION BY customerId ORDER BY run_date, crifApplicationId), run_date) AS days_since_previous,
  value - lag(value) OVER (PARTITION BY customerId ORDER BY run_date, crifApplicationId) AS change
FROM e
"""

POINT_IN_TIME_FEATURES_SQL = """
WITH l AS (
  SELECT digitalLoanAccountId, customerId, loanAccountNumber, disbursementDateTime
  FROM loan_master WHERE digitalLoanAccountId IS NOT NULL AND disbursementDateTime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY digitalLoanAccountId
    ORDER BY disbursementDateTime, loanAccountNumber NULLS LAST, customerId NULLS LAST) = 1),
k AS (
  SELECT l.digitalLoanAccountId AS app, g.*, max(run_date) OVER (PARTITION BY l.digitalLoanAccountId) AS last_date
  FROM l JOIN granted_contracts g
    ON l.customerId = TRY_CAST(g.customerId AS BIGINT) AND g.run_date <= CAST(l.disbursementDateTime AS DATE)),
a AS (
  SELECT app, count(DISTINCT crifApplicationId) AS n_enquiries, max(run_date) AS last_enquiry,
    min(CAST(TRY_STRPTIME(ContractStartDate, '%Y-%m-%d') AS DATE)) AS first_start,
    count(DISTINCT CASE WHEN run_date = last_date THEN CBContractCode END) AS n_contracts,
    count(DISTINCT CASE WHEN run_date = last_date AND ContractPhaseDesc = 'Active' THEN CBContractCode END) AS n_active,
    count(DISTINCT CASE WHEN run_date = last_date AND ContractStatusDesc IN (""" + ", ".join(
        "'" + s.replace("'", "''") + "'" for s in rules.BAD_STATUSES) + """) THEN CBContractCode END) AS n_bad
  FROM k GROUP BY 1),
o AS (
  SELECT app, CAST(sum(b) AS BIGINT) AS outstanding FROM (
    SELECT app, CBContractCode, max(coalesce(TRY_CAST(OutstandingBalance AS BIGINT), 0)) AS b
    FROM k WHERE run_date = last_date AND CBContractCode IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
d AS (
  SELECT loanAccountNumber, CAST(sum(CASE WHEN obs_min_inst_def30 >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS obsFSPD30,
    CAST(sum(CASE WHEN obs_min_inst_def30 >= 2 AND min_inst_def30 IN (1, 2) THEN 1 ELSE 0 END) AS BIGINT) AS defFSPD30
  FROM loan_delinquency GROUP BY 1)
SELECT l.digitalLoanAccountId, l.customerId, l.loanAccountNumber, l.disbursementDateTime,
  coalesce(n_enquiries, 0) AS n_enquiries, last_enquiry, coalesce(n_contracts, 0) AS n_contracts,
  coalesce(n_active, 0) AS n_active, coalesce(n_bad, 0) AS n_bad, coalesce(outstanding, 0) AS outstanding, first_start,
  obsFSPD30, defFSPD30
FROM l LEFT JOIN a ON l.digitalLoanAccountId = a.app LEFT JOIN o ON l.digitalLoanAccountId = o.app
LEFT JOIN d ON l.loanAccountNumber = d.loanAccountNumber
"""
