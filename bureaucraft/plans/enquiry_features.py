"""Per-customer features from bureau enquiries (summary rows).

An enquiry is one bureau pull, dated ``run_date``.  Within a date window each
customer's distinct enquiries are ordered by (run_date, crifApplicationId);
"latest" is the last and "earliest" the first.  Every feature family is one
aggregate over the customer key: latest/earliest values are picked with
``max_by``/``min_by`` on that order, so no window sort is needed and each
customer's rows are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.config import DEFAULT_CONFIG, DatasetConfig
from bureaucraft.functions import parse_whole, safe_divide
from bureaucraft.operators.frames import one_row_per_key
from bureaucraft.sources import read_table

# Score bands reported by the bureau, best first; 'NoScore' when unscored.
SCORE_BANDS = ("Bi", "Ci", "Di", "Ei", "Fi", "Gi", "Hi", "Ii", "Ji")
NO_SCORE = "NoScore"
# Exclusion rule codes of the bureau decision.
EXCLUSION_CODES = ("ExG", "ExD", "ExE", "ExC", "ExI", "ExH")
# Decision words flagged on the latest enquiry.
DECISIONS = ("Approve", "Reject", "Review")

# Numeric summary columns reported as their least and greatest value per customer.
RANGE_COLUMNS = (
    "AgeAtLoanTermination", "AgeAtLoanTerminationMax", "CreditAvgCreditLimit", "CreditHighestCreditLimit",
    "CreditMaxOverdueAmount", "CreditMaxOverdueDays", "CreditNumberOfContracts", "CreditTotalCreditLimit",
    "CreditTotalOutstandingBalanceAmount", "CreditTotalOverdueAmount", "InstMaxOverdueAmount",
    "InstMaxOverdueDays", "InstTotalMonthlyPaymentsAmount", "InstTotalOutstandingBalanceAmount",
    "InstTotalOverdueAmount", "NonInstAvgCreditLimit", "NonInstHighestCreditLimit", "NonInstNumberOfContracts",
    "NonInstTotalOverdraftAmount", "NonInstTotalUtilization",
)
# Columns whose blank value means zero days overdue.
ZERO_WHEN_BLANK = ("CreditMaxOverdueDays", "InstMaxOverdueDays")
# Latest-enquiry counts; a NULL latest value is 0 when the customer has older enquiries.
LATEST_COUNT_COLUMNS = (
    "InstNumberOfContracts", "NumberOfContract", "NumberOfContractOther", "NumberOfContractAC",
    "NumberOfContractACOther", "NumberOfContractCLCA", "NumberOfContractCLCAOther", "NumberOfContractRF",
    "NumberOfContractRFOther", "NumberOfContractRN", "NumberOfContractRNOther", "NumberOfContractRQ",
    "NumberOfContractRQOther", "TotalOutstanding", "TotalOutstandingOther",
)
ARREARS = ("Accounts30Days", "Accounts60Days", "Accounts90Days")


def enquiries_in_window(summary: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct enquiry rows with run_date in the window (both ends inclusive)."""
    return summary.where(F.col("run_date").between(F.lit(cfg.enquiry_start).cast("date"),
                                                   F.lit(cfg.enquiry_end).cast("date"))).distinct()


def _order() -> Column:
    return F.struct("run_date", "crifApplicationId")


def score() -> Column:
    return F.coalesce(parse_whole("ScoreRaw"), F.lit(-1).cast("bigint"))


def band_of(score_range: Column) -> Column:
    code = F.regexp_extract(score_range, "([B-J]i)", 1)
    return F.when(score_range.isNull(), F.lit(NO_SCORE)).otherwise(code)


def _count0(c: str) -> Column:
    return F.coalesce(parse_whole(c), F.lit(0).cast("bigint"))


def _latest_fields() -> dict[str, Column]:
    """Values read from each customer's latest enquiry, picked together by one ``max_by``."""
    fields = {
        "score": score(),
        "band": band_of(F.col("ScoreRange")),
        "decision": F.col("DescisionValue"),
        "exclusion": F.coalesce(F.col("ExclusionRuleCode"), F.lit("")),
        "acc30": _count0("Accounts30Days"),
        "label": F.col("scoreLabelDesc"),
    }
    for a in ARREARS:
        fields[f"arrears_{a}"] = _count0(a) + _count0(a + "Other")
    for c in LATEST_COUNT_COLUMNS:
        fields[f"count_{c}"] = parse_whole(c)
    return fields


def _aggregate(rows: DataFrame, extra: list[Column]) -> DataFrame:
    """One aggregate per customer: row count, latest and earliest enquiry fields, and ``extra``."""
    latest = F.max_by(F.struct(*[v.alias(k) for k, v in _latest_fields().items()]), _order())
    earliest = F.min_by(F.struct(score().alias("score")), _order())
    return rows.groupBy("customerId").agg(F.count(F.lit(1)).alias("__n"), latest.alias("__L"),
                                          earliest.alias("__E"), *extra)


def _score_aggs() -> list[Column]:
    return [
        F.count_distinct("digitalLoanAccountId").alias("cnt_applications"),
        F.max("run_date").alias("latest_enquirydate"),
        F.min("run_date").alias("earliest_enquirydate"),
        F.count_distinct("run_date").alias("no_of_enquiries"),
        F.max(score()).alias("max_scoreraw"),
        F.min(score()).alias("min_scoreraw"),
    ]


def _score_select() -> list[Column]:
    return [F.col(c) for c in ("cnt_applications", "latest_enquirydate", "earliest_enquirydate",
                               "no_of_enquiries", "max_scoreraw", "min_scoreraw")] + [
        F.col("__L.score").alias("latest_score"),
        F.when(F.col("__n") > 1, F.col("__E.score")).alias("earliest_score"),
        F.col("__L.band").alias("latest_band"),
    ]


def _arrears_aggs() -> list[Column]:
    cols = [F.max(F.when(F.col("responseMsg").contains("MORE SUBJECTS"), 1).otherwise(0))
            .cast("bigint").alias("responsemsg_flag")]
    for a in ARREARS:
        cols.append(F.max(_count0(a)).alias(f"{a}_ever"))
        cols.append(F.max(_count0(a + "Other")).alias(f"{a}Other_ever"))
    for f in ("OverlimitFlag", "OverlimitFlagOther"):
        cols.append(F.max(F.when(F.col(f) == "true", 1).otherwise(0)).cast("bigint").alias(f))
    return cols


def _arrears_select() -> list[Column]:
    decision = F.col("__L.decision")
    cols = [F.when(decision.contains(w), 1).otherwise(0).cast("bigint").alias(f"Decision_{w}") for w in DECISIONS]
    cols.append(F.when(decision.isNull(), 1).otherwise(0).cast("bigint").alias("Decision_NA"))
    cols.append(F.col("responsemsg_flag"))
    cols += [F.when(F.col(f"__L.arrears_{a}") > 0, 1).otherwise(0).cast("bigint").alias(f"{a}flag")
             for a in ARREARS]
    for a in ARREARS:
        cols += [F.col(f"{a}_ever"), F.col(f"{a}Other_ever")]
    cols += [F.col("OverlimitFlag"), F.col("OverlimitFlagOther")]
    return cols


def enquiry_score_features(summary: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    agg = _aggregate(enquiries_in_window(summary, cfg), _score_aggs())
    return agg.select("customerId", *_score_select())


def enquiry_arrears_features(summary: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    agg = _aggregate(enquiries_in_window(summary, cfg), _arrears_aggs())
    return agg.select("customerId", *_arrears_select())


def customer_enquiry_features(summary: DataFrame, cfg: DatasetConfig = DEFAULT_CONFIG) -> DataFrame:
    """All enquiry feature families per customer from one aggregate.

    Families: activity, latest decision and exclusion, score extremes and the
    latest/earliest scores, latest score band (one-hot), arrears flags and
    highest counts, parsed min/max of amounts and days, highest card
    utilisation, latest contract counts and over-limit flags.  Values of the
    latest enquiry are taken together by one ``max_by`` over (run_date,
    request id) and unpacked afterwards.
    """
    extra = _score_aggs() + _arrears_aggs()
    extra.append(F.max(F.when(F.col("responseMsg") == "MORE SUBJECTS FOUND", 1).otherwise(0))
                 .cast("bigint").alias("multiple_subjects"))
    ranges = []
    for c in RANGE_COLUMNS:
        v = _count0(c) if c in ZERO_WHEN_BLANK else parse_whole(c)
        extra += [F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max")]
        ranges += [f"{c}_min", f"{c}_max"]
    extra += [F.max(parse_whole("MonthsOfBooks")).alias("MonthsOfBooks_max"),
              F.max(parse_whole("MonthsOfBooksOther")).alias("MonthsOfBooksOther_max")]
    limit = parse_whole("CreditHighestCreditLimit")
    util = F.when(limit == 0, F.lit(0.0)).otherwise(
        F.round(safe_divide(parse_whole("CreditMaxOutstandingBalance"), limit), 2))
    extra.append(F.max(util).alias("max_credit_utilization"))
    agg = _aggregate(enquiries_in_window(summary, cfg), extra)
    exclusion = F.col("__L.exclusion")
    band = F.col("__L.band")
    out = [*_score_select(), *_arrears_select(),
           F.when(exclusion == "", 1).otherwise(0).cast("bigint").alias("No_Exclusion"),
           *[F.when(exclusion.contains(c), 1).otherwise(0).cast("bigint").alias(f"Exclusion_{c}")
             for c in EXCLUSION_CODES],
           F.col("multiple_subjects"),
           *[F.when(band == b, 1).otherwise(0).cast("bigint").alias(f"ScoreRange_{b}")
             for b in (*SCORE_BANDS, NO_SCORE)],
           F.col("__L.acc30").alias("latesteq_Accounts30Days"),
           *[F.col(c) for c in ranges],
           F.col("MonthsOfBooks_max"), F.col("MonthsOfBooksOther_max"), F.col("max_credit_utilization")]
    for c in LATEST_COUNT_COLUMNS:
        latest = F.col(f"__L.count_{c}")
        out.append(F.when(latest.isNull() & (F.col("__n") > 1), F.lit(0)).otherwise(latest).cast("bigint")
                   .alias(f"latest_enq_{c}"))
    out.append(F.col("__L.label").alias("latest_enq_scoreLabelDesc"))
    return agg.select("customerId", *out)


def latest_enquiry_per_customer(summary: DataFrame) -> DataFrame:
    """Each customer's most recent enquiry row, all columns; ties on the day go to the larger request id."""
    return one_row_per_key(summary, ["customerId"], prefer=[F.col("run_date"), F.col("crifApplicationId")],
                           newest=True)


def build_enquiry_score_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer features of the enquiries in a date window."""
    return enquiry_score_features(read_table(spark, base_dir, "bureau_summary"))


def build_enquiry_arrears_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer features of the enquiries in a date window."""
    return enquiry_arrears_features(read_table(spark, base_dir, "bureau_summary"))


def build_customer_enquiry_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer features of the enquiries in a date window."""
    return customer_enquiry_features(read_table(spark, base_dir, "bureau_summary"))


def build_latest_enquiry_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most recent enquiry row."""
    return latest_enquiry_per_customer(read_table(spark, base_dir, "bureau_summary"))


# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs above.

ENQUIRY_SCORE_FEATURES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM bureau_summary
  WHERE run_date BETWEEN DATE '2023-01-01' AND DATE '2023-10-31'),
s AS (
  SELECT *, coalesce(TRY_CAST(ScoreRaw AS BIGINT), -1) AS score,
    row_number() OVER (PARTITION BY customerId ORDER BY run_date DESC, crifApplicationId DESC) AS rl,
    row_number() OVER (PARTITION BY customerId ORDER BY run_date, crifApplicationId) AS re,
    count(*) OVER (PARTITION BY customerId) AS n
  FROM r)
SELECT customerId,
  count(DISTINCT digitalLoanAccountId) AS cnt_applications,
  max(run_date) AS latest_enquirydate,
  min(run_date) AS earliest_enquirydate,
  count(DISTINCT run_date) AS no_of_enquiries,
  max(score) AS max_scoreraw,
  min(score) AS min_scoreraw,
  max(CASE WHEN rl = 1 THEN score END) AS latest_score,
  max(CASE WHEN re = 1 AND n > 1 THEN score END) AS earliest_score,
  max(CASE WHEN rl = 1 THEN CASE WHEN ScoreRange IS NULL THEN 'NoScore'
                                 ELSE regexp_extract(ScoreRange, '([B-J]i)', 1) END END) AS latest_band
FROM s GROUP BY 1
"""

ENQUIRY_ARREARS_FEATURES_SQL = """
WITH r AS (
  SELECT DISTINCT * EXCLUDE (ScoreReasonCodes) FROM bureau_summary
  WHERE run_date BETWEEN DATE '2023-01-01' AND DATE '2023-10-31'),
s AS (
  SELECT *,
    coalesce(TRY_CAST(Accounts30Days AS BIGINT), 0) AS a30, coalesce(TRY_CAST(Accounts30DaysOther AS BIGINT), 0) AS a30o,
    coalesce(TRY_CAST(Accounts60Days AS BIGINT), 0) AS a60, coalesce(TRY_CAST(Accounts60DaysOther AS BIGINT), 0) AS a60o,
    coalesce(TRY_CAST(Accounts90Days AS BIGINT), 0) AS a90, coalesce(TRY_CAST(Accounts90DaysOther AS BIGINT), 0) AS a90o,
    row_number() OVER (PARTITION BY customerId ORDER BY run_date DESC, crifApplicationId DESC) AS rl
  FROM r)
SELECT customerId,
  CAST(max(CASE WHEN rl = 1 AND contains(DescisionValue, 'Approve') THEN 1 ELSE 0 END) AS BIGINT) AS Decision_Approve,
  CAST(max(CASE WHEN rl = 1 AND contains(DescisionValue, 'Reject') THEN 1 ELSE 0 END) AS BIGINT) AS Decision_Reject,
  CAST(max(CASE WHEN rl = 1 AND contains(DescisionValue, 'Review') THEN 1 ELSE 0 END) AS BIGINT) AS Decision_Review,
  CAST(max(CASE WHEN rl = 1 AND DescisionValue IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Decision_NA,
  CAST(max(CASE WHEN contains(responseMsg, 'MORE SUBJECTS') THEN 1 ELSE 0 END) AS BIGINT) AS responsemsg_flag,
  CAST(max(CASE WHEN rl = 1 AND a30 + a30o > 0 THEN 1 ELSE 0 END) AS BIGINT) AS Accounts30Daysflag,
  CAST(max(CASE WHEN rl = 1 AND a60 + a60o > 0 THEN 1 ELSE 0 END) AS BIGINT) AS Accounts60Daysflag,
  CAST(max(CASE WHEN rl = 1 AND a90 + a90o > 0 THEN 1 ELSE 0 END) AS BIGINT) AS Accounts90Daysflag,
  max(a30) AS Accounts30Days_ever, max(a30o) AS Accounts30DaysOther_ever,
  max(a60) AS Accounts60Days_ever, max(a60o) AS Accounts60DaysOther_ever,
  max(a90) AS Accounts90Days_ever, max(a90o) AS Accounts90DaysOther_ever,
  CAST(max(CASE WHEN OverlimitFlag = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS OverlimitFlag,
  CAST(max(CASE WHEN OverlimitFlagOther = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS OverlimitFlagOther
FROM s GROUP BY 1
"""
