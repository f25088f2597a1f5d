"""Profiles, bins and data-quality checks of the loan and bureau tables.

These jobs replace interactive inspection (describe, value counts, plots,
profile reports) with Spark jobs that return tables; only their small
results ever need to leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaucraft.functions import parse_decimal, parse_double, parse_iso_date, parse_whole
from bureaucraft.operators import profiling
from bureaucraft.operators.frames import stack_columns
from bureaucraft.operators.binning import (
    bin_equal_width, bin_quantiles, quantile_edges,
)
from bureaucraft.plans.enquiry_features import latest_enquiry_per_customer
from bureaucraft.sources import read_table

# Loan products with a row-level indicator column.
LOAN_TYPES = ("Quick", "SIL-Instore", "Flex-up", "SIL-Online", "Quick Plus")

# Code columns of the granted contracts that have a description twin ``{code}Desc``.
CODE_COLUMNS = (
    "ContractPhase", "ContractStatus", "ContractType", "Currency", "OriginalCurrency", "Role",
    "BoardResolutionFlag", "CreditPurpose", "HolderLiability", "InstallmentType", "MinPaymentIndicator",
    "OverdueDays", "PaymentMethod", "PaymentPeriodicity", "PremiumCard", "ReorganizedCreditCode",
    "TransactionType", "LinkedSubject_Role", "Note_Type",
)

LOAN_AMOUNT_COLUMNS = ("loanRequestAmount", "disbursedloanamount", "loanRequestTenure")
EMPLOYMENT_TEXT_COLUMNS = ("Currency", "OccupationDesc", "OccupationStatusDesc", "PSICDesc")
EMPLOYMENT_DATE_COLUMNS = ("DateHiredFrom", "DateHiredTo", "LastUpdateDate")
TARGET_RATE_COLUMNS = ("natureofwork", "industryDescription", "new_loan_type")
ASSOCIATION_NUMERIC = ("loanRequestAmount", "disbursedloanamount", "loanRequestTenure")
ASSOCIATION_CATEGORICAL = ("new_loan_type", "loantype", "applicationStatus", "natureofwork")


def equal_width_bins(loans: DataFrame) -> DataFrame:
    return bin_equal_width(loans.select("digitalLoanAccountId", F.col("loanRequestAmount").cast("decimal(38,2)")),
                           "loanRequestAmount")


def decile_bins(loans: DataFrame) -> DataFrame:
    rows = loans.where(F.col("disbursedloanamount").isNotNull()).select(
        "digitalLoanAccountId", F.col("disbursedloanamount").cast("decimal(38,2)"))
    return bin_quantiles(rows, "disbursedloanamount")


def approx_decile_bins(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate decile edges (rank error at most n / accuracy) and exact rows per decile.

    The lowest and highest edges are the exact minimum and maximum so every
    value falls in a decile; decile d holds lower < x <= upper (d = 1 also x = lower).
    """
    x = parse_whole("TotalOutstanding").cast("double")
    vals = summary.select(x.alias("x")).where(F.col("x").isNotNull())
    inner = [F.lit(i / 10) for i in range(1, 10)]
    stats = vals.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"),
                              F.percentile_approx("x", F.array(*inner), accuracy).alias("q"))).scalar()
    edges = F.concat(F.array(stats["lo"]), stats["q"], F.array(stats["hi"]))
    d = (F.size(F.filter(F.col("__q"), lambda e: e < F.col("x"))) + 1).cast("bigint")
    counts = vals.withColumn("__q", stats["q"]).groupBy(d.alias("decile")).agg(F.count(F.lit(1)).alias("n"))
    spine = summary.sparkSession.range(1, 11).select(F.col("id").alias("decile"))
    return (spine.join(counts, "decile", "left")
            .select("decile", F.element_at(edges, F.col("decile").cast("int")).alias("lower"),
                    F.element_at(edges, F.col("decile").cast("int") + 1).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")))


def mean_imputation(summary: DataFrame) -> DataFrame:
    s = parse_double("ScoreRaw")
    mean = summary.agg(F.avg(s)).scalar()
    per_request = summary.groupBy("crifApplicationId").agg(F.max(s).alias("s"))
    return per_request.select("crifApplicationId", F.coalesce(F.col("s"), mean).alias("ScoreRaw_imputed"))


def percentile_brackets(df: DataFrame, id_col: str, value: Column, n: int = 10) -> DataFrame:
    """Per id the greatest positive value; ``n`` percentile brackets (lower, upper] with distinct ids."""
    per_id = df.groupBy(id_col).agg(F.max(value).alias("g")).where(F.col("g") > 0)
    fractions = tuple(i / n for i in range(n + 1))
    fitted = quantile_edges(per_id, "g", fractions)
    idx = F.greatest(F.size(F.filter(F.col("__edges"), lambda e: e < F.col("g"))), F.lit(1))
    # per_id holds one row per id, so a plain (map-side combined) count is the distinct count.
    counts = (per_id.withColumn("__edges", fitted.scalar()).groupBy(idx.alias("bracket"))
              .agg(F.count(F.lit(1)).alias("n")))
    # Brackets come from the edges, so empty ones are rows too; a single edge is a bracket of one value.
    brackets = (fitted.select(F.col("edges").alias("e")).select("e", F.explode(F.sequence(F.lit(1), F.greatest(F.size("e") - 1, F.lit(1)))).alias("bracket"))
                .select("bracket", F.get("e", F.col("bracket") - 1).alias("lower"),
                        F.coalesce(F.get("e", F.col("bracket")), F.get("e", F.col("bracket") - 1)).alias("upper")))
    return brackets.join(counts, "bracket", "left").select(
        F.col("bracket").cast("bigint"), "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_customers"))


def income_by_pay_period(employment: DataFrame) -> DataFrame:
    """Gross income, occupation and industry, described for each pay period on its own; unreadable income counts as 0."""
    period = "AnnualMonthlyIndicator"
    income = F.coalesce(parse_decimal("GrossIncome", 38, 6).cast("bigint"), F.lit(0)).alias("GrossIncome")
    numbers = profiling.describe_columns(employment.select(period, income), ["GrossIncome"], period)
    texts = profiling.describe_text(employment, EMPLOYMENT_TEXT_COLUMNS, period)
    return numbers.unionByName(texts, allowMissingColumns=True).select(
        period, "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "n_distinct", "top", "top_count")


def one_hot_flags(loans: DataFrame, values=LOAN_TYPES) -> DataFrame:
    flags = [F.when(F.col("new_loan_type") == v, 1).otherwise(0).cast("bigint")
             .alias("new_loan_type_" + "".join(ch for ch in v if ch.isalnum())) for v in values]
    return loans.select("digitalLoanAccountId", "new_loan_type", *flags)


def code_dictionary(granted: DataFrame, codes=CODE_COLUMNS) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("code"), F.col(c + "Desc").alias("description"))
                    for c in codes])
    return (granted.select(F.inline(arr)).groupBy("attribute", "code", "description")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def level_distribution(summary: DataFrame) -> DataFrame:
    latest = latest_enquiry_per_customer(summary)
    v = parse_whole("NumberOfContract")
    # One latest row per customer: counting rows counts customers, combined map-side.
    per_level = (latest.select(v.alias("level"), "customerId").where(F.col("level") > 0)
                 .groupBy("level").agg(F.count(F.lit(1)).alias("n_customers")))
    stats = per_level.agg(F.struct(F.count(F.lit(1)).alias("k"), F.max("n_customers").alias("hi"),
                                   F.min("n_customers").alias("lo"))).scalar()
    return per_level.select("level", F.col("n_customers").cast("bigint"), stats["k"].cast("bigint").alias("n_levels"),
                            (F.col("n_customers") == stats["hi"]).alias("is_most_common"),
                            (F.col("n_customers") == stats["lo"]).alias("is_least_common"))


def target_rate_by_value(loans: DataFrame, columns=TARGET_RATE_COLUMNS, target: str = "defFPD30") -> DataFrame:
    rows = loans.where(F.col(target).isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    long = stack_columns(rows, [target], list(columns))
    per = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col(target) == 1, 1).otherwise(0)).cast("bigint").alias("n_default"))
    return per.select("column_name", "value", "n_rows", "n_default",
                      (F.col("n_default") / F.col("n_rows")).alias("default_rate"),
                      (F.col("n_rows") / total).alias("share"))


def table_profile(df: DataFrame, target: str | None = None, top: int = 5) -> DataFrame:
    """Long profile: (column_name, section, key, value) rows with the type, missing counts,
    numeric statistics, most frequent values and, with a target, its rate per frequent value."""
    miss = profiling.missing_profile(df)
    base = miss.select("column_name", F.lit("missing").alias("section"),
                       F.inline(F.array(
                           F.struct(F.lit("data_type").alias("key"), F.col("data_type").alias("value")),
                           F.struct(F.lit("n_rows").alias("key"), F.col("n_rows").cast("string").alias("value")),
                           F.struct(F.lit("n_null").alias("key"), F.col("n_null").cast("string").alias("value")),
                           F.struct(F.lit("n_blank").alias("key"), F.col("n_blank").cast("string").alias("value")),
                           F.struct(F.lit("pct_null").alias("key"), F.col("pct_null").cast("string").alias("value")))))
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double", "decimal", "float", "short")]
    parts = [base]
    if numeric:
        desc = profiling.describe_columns(df, numeric)
        stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
        parts.append(desc.select("column_name", F.lit("statistics").alias("section"),
                                 F.inline(F.array(*[F.struct(F.lit(s).alias("key"), F.col(s).cast("string").alias("value"))
                                                    for s in stats]))))
    simple = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("array", "map", "struct")]
    extra = [target] if target else []
    long = stack_columns(df, extra, simple)
    agg = [F.count(F.lit(1)).alias("n")]
    if target:
        agg.append(F.avg(F.col(target).cast("double")).alias("rate"))
    freq = long.groupBy("column_name", "value").agg(*agg)
    # The ranking window spans distinct values of one column at a time.
    ranked = freq.withColumn("r", F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("n"), F.col("value").asc_nulls_first())))
    top_rows = ranked.where(F.col("r") <= top)
    parts.append(top_rows.select("column_name", F.lit("frequent").alias("section"),
                                 F.coalesce("value", F.lit("<NULL>")).alias("key"),
                                 F.col("n").cast("string").alias("value")))
    if target:
        parts.append(top_rows.select("column_name", F.lit(f"{target}_rate").alias("section"),
                                     F.coalesce("value", F.lit("<NULL>")).alias("key"),
                                     F.col("rate").cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loan_master_checks(loans: DataFrame) -> DataFrame:
    """One row of data-quality counts over disbursed loans.

    Repeated whole rows and repeated application ids are counted from
    grouped sub-aggregates referenced as scalar subqueries.
    """
    d = loans.where(F.col("flagDisbursement") == 1)
    groups = d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("m"))
    in_repeats = groups.agg(F.sum(F.when(F.col("m") > 1, F.col("m")).otherwise(0))).scalar()
    per_app = (d.where(F.col("digitalLoanAccountId").isNotNull()).groupBy("digitalLoanAccountId")
               .agg(F.count(F.lit(1)).alias("m")))
    repeated_app = per_app.agg(F.sum(F.when(F.col("m") > 1, F.col("m")).otherwise(0))).scalar()
    dla, lan = F.col("digitalLoanAccountId"), F.col("loanAccountNumber")
    counts = d.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.sum(F.when(dla.isNull() & lan.isNotNull(), 1).otherwise(0)).cast("bigint").alias("loan_without_application"),
        F.sum(F.when(dla.isNotNull() & lan.isNull(), 1).otherwise(0)).cast("bigint").alias("application_without_loan"),
        F.sum(F.when(F.col("loanRequestAmount").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_request_amount"))
    return counts.select(
        "total_rows", "loan_without_application", "application_without_loan",
        F.coalesce(in_repeats, F.lit(0)).cast("bigint").alias("rows_in_repeated_groups"),
        F.coalesce(repeated_app, F.lit(0)).cast("bigint").alias("rows_with_repeated_application"),
        F.coalesce("missing_request_amount", F.lit(0)).cast("bigint").alias("missing_request_amount"))


def paired_id_consistency(loans: DataFrame) -> DataFrame:
    lan_null = F.col("loanAccountNumber").isNull()
    ts_null = F.col("disbursementDateTime").isNull()
    return loans.where(lan_null != ts_null).select("digitalLoanAccountId", "loanAccountNumber",
                                                   "disbursementDateTime", "flagDisbursement")


def guarantee_coverage(guarantees: DataFrame) -> DataFrame:
    start = parse_iso_date("Guarantee_ValidityStartDate")
    end = parse_iso_date("Guarantee_ValidityEndDate")
    return guarantees.agg(
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"),
        F.min(start).alias("first_validity_start"), F.max(end).alias("last_validity_end"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("customerId").cast("bigint").alias("n_customers"),
        F.sum(F.when(end < start, 1).otherwise(0)).cast("bigint").alias("n_end_before_start"))


def brand_type_customers(leasing: DataFrame) -> DataFrame:
    """Distinct customers for every (brand, good type) pair of occurring brands and types, 0 when none.

    Each brand is paired with the list of types, so any spelling and number of types stays a row of its own.
    """
    rows = leasing.where(F.col("GoodBrand").isNotNull() & F.col("GoodTypeDesc").isNotNull())
    # Distinct (brand, type, customer) first, so a popular brand is not counted in one task.
    pairs = rows.select("GoodBrand", "GoodTypeDesc", "customerId").where(F.col("customerId").isNotNull()).distinct()
    counts = pairs.groupBy("GoodBrand", "GoodTypeDesc").agg(F.count(F.lit(1)).alias("n"))
    types = rows.agg(F.collect_set("GoodTypeDesc")).scalar()
    grid = (rows.select("GoodBrand").distinct().withColumn("__types", types)
            .select("GoodBrand", F.explode("__types").alias("GoodTypeDesc")))
    return grid.join(counts, ["GoodBrand", "GoodTypeDesc"], "left").select(
        "GoodBrand", "GoodTypeDesc", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_customers"))


def _section(df: DataFrame, section: str, key: Column, detail: Column, value: Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"),
                     detail.cast("string").alias("detail"), value.cast("string").alias("value"))


def leasing_profile(leasing: DataFrame) -> DataFrame:
    """Long profile of leased goods: value brackets over customers, manufacturing-date
    coverage, and distinct customers per brand and good type."""
    brackets = percentile_brackets(leasing, "customerId", parse_double("GoodValue"))
    cover = profiling.date_coverage(leasing, ["ManufacturingDate"])
    grid = brand_type_customers(leasing)
    return (_section(brackets, "value_bracket", F.col("bracket"),
                     F.concat_ws("-", F.col("lower").cast("string"), F.col("upper").cast("string")), F.col("n_customers"))
            .unionByName(_section(cover.select(F.inline(F.array(
                F.struct(F.lit("earliest").alias("k"), F.col("earliest").cast("string").alias("v")),
                F.struct(F.lit("latest").alias("k"), F.col("latest").cast("string").alias("v")),
                F.struct(F.lit("n_readable").alias("k"), F.col("n_readable").cast("string").alias("v")),
                F.struct(F.lit("n_unreadable").alias("k"), F.col("n_unreadable").cast("string").alias("v")),
                F.struct(F.lit("n_null").alias("k"), F.col("n_null").cast("string").alias("v"))))),
                "manufacturing_date", F.col("k"), F.lit(None), F.col("v")))
            .unionByName(_section(grid, "brand_type", F.col("GoodBrand"), F.col("GoodTypeDesc"), F.col("n_customers"))))


def employment_profile(employment: DataFrame) -> DataFrame:
    """Long profile of employment records: hire-date coverage, income brackets over customers,
    and distinct customers per occupation, occupation status and industry."""
    cover = profiling.date_coverage(employment, ["DateHiredFrom", "DateHiredTo"])
    brackets = percentile_brackets(employment, "customerId", parse_double("GrossIncome"))
    levels = stack_columns(
        employment.withColumn("industry", F.regexp_replace("PSICDesc", r"^\d+\s*-\s*", "")),
        ["customerId"], ["OccupationDesc", "OccupationStatusDesc", "industry"])
    per_level = (levels.where(F.col("customerId").isNotNull()).distinct()
                 .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    cover_long = cover.select("column_name", F.inline(F.array(
        F.struct(F.lit("earliest").alias("k"), F.col("earliest").cast("string").alias("v")),
        F.struct(F.lit("latest").alias("k"), F.col("latest").cast("string").alias("v")),
        F.struct(F.lit("n_readable").alias("k"), F.col("n_readable").cast("string").alias("v")),
        F.struct(F.lit("n_unreadable").alias("k"), F.col("n_unreadable").cast("string").alias("v")),
        F.struct(F.lit("n_null").alias("k"), F.col("n_null").cast("string").alias("v")))))
    return (_section(cover_long, "hire_date_coverage", F.col("column_name"), F.col("k"), F.col("v"))
            .unionByName(_section(brackets, "income_bracket", F.col("bracket"),
                                  F.concat_ws("-", F.col("lower").cast("string"), F.col("upper").cast("string")),
                                  F.col("n_customers")))
            .unionByName(_section(per_level, "customers_per_level", F.col("column_name"), F.col("value"), F.col("n"))))


# Jobs ----------------------------------------------------------------------

def build_equal_width_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binning and distribution shapes."""
    return equal_width_bins(read_table(spark, base_dir, "loan_master"))


def build_decile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binning and distribution shapes."""
    return decile_bins(read_table(spark, base_dir, "loan_master"))


def build_approx_decile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binning and distribution shapes."""
    return approx_decile_bins(read_table(spark, base_dir, "bureau_summary"))


def build_mean_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple feature transforms."""
    return mean_imputation(read_table(spark, base_dir, "bureau_summary"))


def build_percentile_brackets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binning and distribution shapes."""
    return percentile_brackets(read_table(spark, base_dir, "employment_records"), "customerId",
                               parse_double("GrossIncome"))


def build_one_hot_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple feature transforms."""
    return one_hot_flags(read_table(spark, base_dir, "loan_master"))


def build_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality checks; the last routes failing rows to a quarantine table."""
    return profiling.duplicate_row_groups(read_table(spark, base_dir, "bureau_summary"))


def build_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality checks; the last routes failing rows to a quarantine table."""
    return profiling.duplicate_keys(read_table(spark, base_dir, "granted_contracts"),
                                    ["digitalLoanAccountId", "crifApplicationId", "run_date", "CBContractCode"])


def build_paired_id_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality checks; the last routes failing rows to a quarantine table."""
    return paired_id_consistency(read_table(spark, base_dir, "loan_master"))


def build_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return profiling.missing_profile(read_table(spark, base_dir, "granted_contracts"))


def build_loan_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """An exact-size seeded sample independent of partitioning."""
    return profiling.seeded_sample(read_table(spark, base_dir, "loan_master"), 1000, 42)


def build_extreme_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    loans = read_table(spark, base_dir, "loan_master").where(F.col("disbursedloanamount").isNotNull())
    return profiling.extreme_rows(loans, "disbursedloanamount",
                                  ["digitalLoanAccountId", "customerId", "loanAccountNumber", "disbursedloanamount"])


def build_value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return profiling.value_frequencies(read_table(spark, base_dir, "loan_master"), "new_loan_type")


def build_income_by_pay_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income, occupation and industry of all employment records by pay period."""
    return income_by_pay_period(read_table(spark, base_dir, "employment_records"))


def build_describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return profiling.describe_columns(read_table(spark, base_dir, "loan_master"), list(LOAN_AMOUNT_COLUMNS))


def build_date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return profiling.date_coverage(read_table(spark, base_dir, "employment_records"), list(EMPLOYMENT_DATE_COLUMNS))


def build_code_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return code_dictionary(read_table(spark, base_dir, "granted_contracts"))


def build_level_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return level_distribution(read_table(spark, base_dir, "bureau_summary"))


def build_histogram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binning and distribution shapes."""
    return profiling.histogram(read_table(spark, base_dir, "loan_master"), "loanRequestAmount", 10)


def build_kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binning and distribution shapes."""
    return profiling.kernel_density(read_table(spark, base_dir, "loan_master"), "disbursedloanamount", 100)


def build_target_rate_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return target_rate_by_value(read_table(spark, base_dir, "loan_master"))


def build_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return table_profile(read_table(spark, base_dir, "loan_master"), target="defFPD30")


def build_column_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return profiling.associations(read_table(spark, base_dir, "loan_master"), list(ASSOCIATION_NUMERIC),
                                  list(ASSOCIATION_CATEGORICAL))


def build_approx_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profiles as tables."""
    return profiling.approx_distinct_profile(read_table(spark, base_dir, "granted_contracts"))


def build_loan_master_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality checks; the last routes failing rows to a quarantine table."""
    return loan_master_checks(read_table(spark, base_dir, "loan_master"))


def build_guarantee_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the leasing, employment and guarantee records."""
    return guarantee_coverage(read_table(spark, base_dir, "contract_guarantees"))


def build_leasing_brand_type_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the leasing, employment and guarantee records."""
    return brand_type_customers(read_table(spark, base_dir, "leased_goods"))


def build_leasing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the leasing, employment and guarantee records."""
    return leasing_profile(read_table(spark, base_dir, "leased_goods"))


def build_employment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the leasing, employment and guarantee records."""
    return employment_profile(read_table(spark, base_dir, "employment_records"))


# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs above.

CODE_DICTIONARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS attribute, {c} AS code, {c}Desc AS description, count(*) AS n_rows "
    f"FROM granted_contracts GROUP BY 1, 2, 3" for c in CODE_COLUMNS)

DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS n_copies FROM bureau_summary GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_KEYS_SQL = """
WITH r AS (SELECT *, count(*) AS m FROM granted_contracts GROUP BY ALL)
SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode,
  CAST(sum(m) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM r GROUP BY 1, 2, 3, 4 HAVING sum(m) > 1
"""

VALUE_FREQUENCIES_SQL = """
WITH c AS (SELECT new_loan_type AS value, count(*) AS n_rows FROM loan_master WHERE new_loan_type IS NOT NULL GROUP BY 1)
SELECT value, n_rows, n_rows * 100.0 / (SELECT count(*) FROM loan_master) AS pct,
  row_number() OVER (ORDER BY n_rows DESC, value) AS rank
FROM c
"""

GUARANTEE_COVERAGE_SQL = """
SELECT min(run_date) AS first_run_date, max(run_date) AS last_run_date,
  min(CAST(TRY_STRPTIME(Guarantee_ValidityStartDate, '%Y-%m-%d') AS DATE)) AS first_validity_start,
  max(CAST(TRY_STRPTIME(Guarantee_ValidityEndDate, '%Y-%m-%d') AS DATE)) AS last_validity_end,
  count(*) AS n_rows, count(DISTINCT customerId) AS n_customers,
  CAST(sum(CASE WHEN CAST(TRY_STRPTIME(Guarantee_ValidityEndDate, '%Y-%m-%d') AS DATE)
                   < CAST(TRY_STRPTIME(Guarantee_ValidityStartDate, '%Y-%m-%d') AS DATE) THEN 1 ELSE 0 END) AS BIGINT)
    AS n_end_before_start
FROM contract_guarantees
"""

LOAN_MASTER_CHECKS_SQL = """
WITH d AS (SELECT * FROM loan_master WHERE flagDisbursement = 1),
g AS (SELECT d.*, count(*) AS m FROM d GROUP BY ALL),
a AS (SELECT count(*) AS m FROM d WHERE digitalLoanAccountId IS NOT NULL GROUP BY digitalLoanAccountId)
SELECT count(*) AS total_rows,
  CAST(sum(CASE WHEN digitalLoanAccountId IS NULL AND loanAccountNumber IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS loan_without_application,
  CAST(sum(CASE WHEN digitalLoanAccountId IS NOT NULL AND loanAccountNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS application_without_loan,
  (SELECT CAST(coalesce(sum(CASE WHEN m > 1 THEN m ELSE 0 END), 0) AS BIGINT) FROM g) AS rows_in_repeated_groups,
  (SELECT CAST(coalesce(sum(CASE WHEN m > 1 THEN m ELSE 0 END), 0) AS BIGINT) FROM a) AS rows_with_repeated_application,
  CAST(sum(CASE WHEN loanRequestAmount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_request_amount
FROM d
"""

EQUAL_WIDTH_BINS_SQL = """
WITH s AS (SELECT min(loanRequestAmount) AS lo, max(loanRequestAmount) AS hi FROM loan_master),
b AS (
  SELECT digitalLoanAccountId, CAST(loanRequestAmount AS DECIMAL(38, 2)) AS loanRequestAmount,
    CASE WHEN loanRequestAmount IS NULL THEN NULL
         WHEN hi = lo THEN 2
         ELSE (CASE WHEN 5 * (loanRequestAmount - lo) > 1 * (hi - lo) THEN 1 ELSE 0 END)
            + (CASE WHEN 5 * (loanRequestAmount - lo) > 2 * (hi - lo) THEN 1 ELSE 0 END)
            + (CASE WHEN 5 * (loanRequestAmount - lo) > 3 * (hi - lo) THEN 1 ELSE 0 END)
            + (CASE WHEN 5 * (loanRequestAmount - lo) > 4 * (hi - lo) THEN 1 ELSE 0 END) END AS bin_index
  FROM loan_master, s)
SELECT digitalLoanAccountId, loanRequestAmount, CAST(bin_index AS BIGINT) AS bin_index,
  ['Very Low', 'Low', 'Medium', 'High', 'Very High'][bin_index + 1] AS bin_label
FROM b
"""

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM loan_master"
    for c in LOAN_AMOUNT_COLUMNS)

INCOME_BY_PAY_PERIOD_SQL = """
WITH e AS (SELECT *, trunc(coalesce(TRY_CAST(GrossIncome AS DOUBLE), 0)) AS income FROM employment_records)
SELECT AnnualMonthlyIndicator, 'GrossIncome' AS column_name, count(*) AS count, avg(income) AS mean, stddev_samp(income) AS std,
  min(income) AS min, quantile_cont(income, 0.25) AS p25, quantile_cont(income, 0.5) AS p50, quantile_cont(income, 0.75) AS p75,
  max(income) AS max, NULL AS n_distinct, NULL AS top, NULL AS top_count
FROM e GROUP BY 1
""" + "".join(f"""UNION ALL
SELECT AnnualMonthlyIndicator, '{c}', CAST(sum(CASE WHEN {c} IS NULL THEN 0 ELSE n END) AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  count({c}), first({c} ORDER BY {c} IS NULL, n DESC, {c}), first(CASE WHEN {c} IS NOT NULL THEN n END ORDER BY {c} IS NULL, n DESC, {c})
FROM (SELECT AnnualMonthlyIndicator, {c}, count(*) AS n FROM employment_records GROUP BY 1, 2) GROUP BY 1
""" for c in EMPLOYMENT_TEXT_COLUMNS)

TARGET_RATE_BY_VALUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows, "
    f"CAST(sum(CASE WHEN defFPD30 = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_default, "
    f"sum(CASE WHEN defFPD30 = 1 THEN 1 ELSE 0 END) / count(*) AS default_rate, "
    f"count(*) / (SELECT count(*) FROM loan_master WHERE defFPD30 IS NOT NULL) AS share "
    f"FROM loan_master WHERE defFPD30 IS NOT NULL GROUP BY 1, 2" for c in TARGET_RATE_COLUMNS)

PAIRED_ID_CONSISTENCY_SQL = """
SELECT digitalLoanAccountId, loanAccountNumber, disbursementDateTime, flagDisbursement FROM loan_master
WHERE (loanAccountNumber IS NULL) <> (disbursementDateTime IS NULL)
"""

ONE_HOT_FLAGS_SQL = """
SELECT digitalLoanAccountId, new_loan_type,
  CAST(coalesce(new_loan_type = 'Quick', false) AS BIGINT) AS new_loan_type_Quick,
  CAST(coalesce(new_loan_type = 'SIL-Instore', false) AS BIGINT) AS new_loan_type_SILInstore,
  CAST(coalesce(new_loan_type = 'Flex-up', false) AS BIGINT) AS new_loan_type_Flexup,
  CAST(coalesce(new_loan_type = 'SIL-Online', false) AS BIGINT) AS new_loan_type_SILOnline,
  CAST(coalesce(new_loan_type = 'Quick Plus', false) AS BIGINT) AS new_loan_type_QuickPlus
FROM loan_master
"""

LEVEL_DISTRIBUTION_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY run_date DESC, crifApplicationId DESC) AS rn
    FROM bureau_summary) WHERE rn = 1),
lv AS (
  SELECT TRY_CAST(NumberOfContract AS BIGINT) AS level, count(DISTINCT customerId) AS n_customers
  FROM latest WHERE TRY_CAST(NumberOfContract AS BIGINT) > 0 GROUP BY 1)
SELECT level, n_customers, (SELECT count(*) FROM lv) AS n_levels,
  n_customers = (SELECT max(n_customers) FROM lv) AS is_most_common,
  n_customers = (SELECT min(n_customers) FROM lv) AS is_least_common
FROM lv
"""

DECILE_BINS_SQL = """
WITH r AS (SELECT digitalLoanAccountId, CAST(disbursedloanamount AS DECIMAL(38, 2)) AS x
           FROM loan_master WHERE disbursedloanamount IS NOT NULL),
e AS (SELECT list_sort(list_distinct(list_transform(
        quantile_cont(CAST(x AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
        lambda v: round(v, 9)))) AS edges FROM r),
b AS (SELECT r.*, e.edges, greatest(len(list_filter(e.edges, lambda v: v < CAST(r.x AS DOUBLE))) - 1, 0) AS i
      FROM r, e)
SELECT digitalLoanAccountId, x AS disbursedloanamount, CAST(i AS BIGINT) AS bin_index,
  CASE WHEN CAST(x AS DOUBLE) <= edges[1] THEN 'nan'
       ELSE printf('%.2f', round_even(edges[i + 1], 2)) || '-' || printf('%.2f', round_even(edges[i + 2], 2)) END
    AS bin_label
FROM b
"""

MEAN_IMPUTATION_SQL = """
SELECT crifApplicationId,
  coalesce(max(TRY_CAST(ScoreRaw AS DOUBLE)), (SELECT avg(TRY_CAST(ScoreRaw AS DOUBLE)) FROM bureau_summary))
    AS ScoreRaw_imputed
FROM bureau_summary GROUP BY 1
"""

DATE_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"min(CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE)) AS earliest, "
    f"max(CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE)) AS latest, "
    f"count(TRY_STRPTIME({c}, '%Y-%m-%d')) AS n_readable, "
    f"CAST(sum(CASE WHEN {c} IS NOT NULL AND TRY_STRPTIME({c}, '%Y-%m-%d') IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
    f"AS n_unreadable, CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null "
    f"FROM employment_records" for c in EMPLOYMENT_DATE_COLUMNS)

LEASING_BRAND_TYPE_CUSTOMERS_SQL = """
WITH r AS (SELECT * FROM leased_goods WHERE GoodBrand IS NOT NULL AND GoodTypeDesc IS NOT NULL),
b AS (SELECT DISTINCT GoodBrand FROM r),
t AS (SELECT DISTINCT GoodTypeDesc FROM r),
c AS (SELECT GoodBrand, GoodTypeDesc, count(DISTINCT customerId) AS n FROM r GROUP BY 1, 2)
SELECT b.GoodBrand, t.GoodTypeDesc, CAST(coalesce(c.n, 0) AS BIGINT) AS n_customers
FROM b CROSS JOIN t LEFT JOIN c ON c.GoodBrand = b.GoodBrand AND c.GoodTypeDesc = t.GoodTypeDesc
"""

EXTREME_ROWS_SQL = """
WITH r AS (SELECT * FROM loan_master WHERE disbursedloanamount IS NOT NULL)
SELECT 'max' AS which, digitalLoanAccountId, customerId, loanAccountNumber, disbursedloanamount
FROM r WHERE disbursedloanamount = (SELECT max(disbursedloanamount) FROM r)
UNION ALL
SELECT 'min', digitalLoanAccountId, customerId, loanAccountNumber, disbursedloanamount
FROM r WHERE disbursedloanamount = (SELECT min(disbursedloanamount) FROM r)
"""
