"""Per-customer feature blocks from the parsed contract history and summaries.

Each block counts, per customer, the distinct applications and distinct
contracts that fall in each (instalment type, category) of one attribute.
Categories are the attribute's text value, a decile range, or an
equal-width band labelled with the values observed in it.  Bin edges are fitted
per attribute on the distinct (customer, application, contract, run date,
instalment type, value) tuples, not on raw rows.

The history is dealt out by customer once, as it is.  Only then each row is
stacked into one row per attribute, so the long rows are counted where they
arise and never shuffled or stored.  Fitted edges form a table with one row per
attribute (a handful of rows) that is broadcast back onto the tuples.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaucraft.functions import month_diff, parse_double, parse_iso_date, parse_whole
from bureaucraft.operators.binning import (
    DECILES, EQUAL_WIDTH_LABELS, distinct_edges, equal_width_index, exact_percentiles, quantile_index, quantile_label,
)
from bureaucraft.operators.frames import deal_rows, pivot_wide
from bureaucraft.session import store_rows
from bureaucraft.sources import read_table

TUPLE_KEYS = ["customerId", "digitalLoanAccountId", "CBContractCode", "run_date", "ContractInstallmentType"]

# Descriptive attributes whose missing value is the category 'NA'.
CATEGORY_NA_ATTRIBUTES = (
    "ContractHistoryType", "RoleDesc", "ContractType", "ContractPhase", "ContractStatus", "PaymentPeriodicity",
    "CreditPurpose", "PaymentMethod", "InstallmentTypeDesc", "TransactionType",
)
# Code attributes whose missing value is the category '-1'.
CATEGORY_MINUS_ONE_ATTRIBUTES = ("PremiumCard", "OverdueDays", "MinPaymentIndicator", "ReorganizedCreditCode",
                                 "FlagCardUsed")
# Amounts and counts banded by deciles (missing is -1).
QUANTILE_ATTRIBUTES = ("MonthlyPaymentAmount", "CreditLimit", "LastPaymentAmount", "OutstandingBalance",
                       "OverduePaymentsNumber", "FinancedAmount")
# Amounts and counts banded by five equal-width ranges (missing is -1).
RANGE_ATTRIBUTES = ("TimesCardUsed", "OutstandingBalanceUnbilled", "MinPaymentPercentage", "Leasing_GoodValue")

MONTH_GAPS_EQUAL_WIDTH = ("months_since_last_payment", "guarantee_months")
MONTH_GAPS_DECILE = ("months_to_next_payment",)

OUTPUT = ["customerId", "attribute", "category", "n_applications", "n_contracts"]

# A history row gives up to 56 rows to count, so this many fit a task's memory.
HISTORY_ROWS_PER_TASK = 25_000


def _count_blocks(tuples: DataFrame, label: Column) -> DataFrame:
    """Distinct applications and contracts per customer, attribute and category; nulls do not count."""
    cat = F.concat(F.col("ContractInstallmentType"), F.lit("_"), label)
    ids = F.array(F.struct(F.lit(True).alias("application"), F.col("digitalLoanAccountId").alias("id")),
                  F.struct(F.lit(False).alias("application"), F.col("CBContractCode").alias("id")))
    # Two plain aggregates keep the rows where they are; two distinct counts in one aggregate would shuffle them.
    return (tuples.select("customerId", "attribute", cat.alias("category"), F.inline(ids)).distinct()
            .groupBy("customerId", "attribute", "category")
            .agg(F.count(F.when(F.col("application"), F.col("id"))).alias("n_applications"),
                 F.count(F.when(~F.col("application"), F.col("id"))).alias("n_contracts"))
            .select(*OUTPUT))


def quantile_banded(tuples: DataFrame, exact: bool = True) -> DataFrame:
    """Adds ``label``: decile range of x fitted per attribute on distinct tuples; the lowest edge is 'nan'.

    ``exact=False`` uses Spark's bounded quantile sketch, with the exact minimum
    and maximum as the outer edges.
    """
    once = tuples.select(*TUPLE_KEYS, "attribute", "x").distinct()
    if exact:
        fitted = exact_percentiles(once, ["attribute"], "x", DECILES)
    else:
        x = F.col("x").cast("double")
        inner = F.percentile_approx(x, F.array(*[F.lit(f) for f in DECILES[1:-1]]), 10000)
        fitted = once.groupBy("attribute").agg(F.concat(F.array(F.min(x)), inner, F.array(F.max(x))).alias("percentiles"))
    edges = fitted.select("attribute", distinct_edges(F.col("percentiles")).alias("__edges"))
    # One row per attribute: a proven small side.
    t = tuples.join(F.broadcast(edges), "attribute")
    idx = quantile_index(F.col("x"), F.col("__edges"))
    return t.withColumn("label", quantile_label(F.col("x"), F.col("__edges"), idx)).drop("__edges")


def range_banded(tuples: DataFrame) -> DataFrame:
    """Adds ``label``: equal-width band name with the least and greatest x observed in it."""
    stats = tuples.groupBy("attribute").agg(F.min("x").alias("__lo"), F.max("x").alias("__hi"))
    t = tuples.join(F.broadcast(stats), "attribute")
    t = t.withColumn("__band", equal_width_index(F.col("x"), F.col("__lo"), F.col("__hi")))
    limits = t.groupBy("attribute", "__band").agg(F.min("x").alias("__bmin"), F.max("x").alias("__bmax"))
    # At most five bands per attribute.
    t = t.join(F.broadcast(limits), ["attribute", "__band"])
    name = F.element_at(F.array(*[F.lit(s) for s in EQUAL_WIDTH_LABELS]), F.col("__band").cast("int") + 1)
    label = F.concat(name, F.lit("_Min"), F.col("__bmin").cast("bigint").cast("string"),
                     F.lit("_Max"), F.col("__bmax").cast("bigint").cast("string"))
    return t.withColumn("label", label).drop("__lo", "__hi", "__band", "__bmin", "__bmax")


def month_gaps(history: DataFrame) -> dict[str, Column]:
    def gap(end: Column, start: Column) -> Column:
        return F.coalesce(month_diff(end, start), F.lit(-1)).cast("bigint")

    return {
        "months_since_last_payment": gap(F.col("run_date"), parse_iso_date("LastPaymentDate")),
        "months_to_next_payment": gap(F.col("run_date"), parse_iso_date("NextPaymentDate")),
        "guarantee_months": gap(parse_iso_date("Guarantee_ValidityEndDate"),
                                parse_iso_date("Guarantee_ValidityStartDate")),
    }


def _attribute_values(history: DataFrame, kinds: Sequence[str]) -> list[Column]:
    """(attribute, kind, text value, numeric value) structs of every attribute of the given kinds."""
    def entry(a: str, kind: str, label: Column | None, x: Column | None) -> Column:
        return F.struct(F.lit(a).alias("attribute"), F.lit(kind).alias("kind"),
                        (label if label is not None else F.lit(None)).cast("string").alias("label"),
                        (x if x is not None else F.lit(None)).cast("double").alias("x"))

    out = []
    if "category" in kinds:
        out += [entry(a, "category", F.coalesce(F.col(a), F.lit("NA")), None) for a in CATEGORY_NA_ATTRIBUTES]
        out += [entry(a, "category", F.coalesce(F.col(a), F.lit("-1")), None) for a in CATEGORY_MINUS_ONE_ATTRIBUTES]
    if "quantile" in kinds:
        out += [entry(a, "quantile", None, F.coalesce(parse_double(a), F.lit(-1.0))) for a in QUANTILE_ATTRIBUTES]
    if "range" in kinds:
        out += [entry(a, "range", None, F.coalesce(parse_whole(a), F.lit(-1))) for a in RANGE_ATTRIBUTES]
    if "month" in kinds:
        gaps = month_gaps(history)
        out += [entry(a, "range", None, gaps[a]) for a in MONTH_GAPS_EQUAL_WIDTH]
        out += [entry(a, "quantile", None, gaps[a]) for a in MONTH_GAPS_DECILE]
    return out


def history_tuples(history: DataFrame, kinds: Sequence[str] = ("category", "quantile", "range", "month")) -> DataFrame:
    """(customer, application, contract, run date, instalment type, attribute, value) of every row; repeats are kept."""
    return history.select(
        "customerId", "digitalLoanAccountId", "CBContractCode", "run_date",
        F.coalesce(F.col("ContractInstallmentType"), F.lit("NA")).alias("ContractInstallmentType"),
        F.inline(F.array(*_attribute_values(history, kinds))))


def history_blocks(history: DataFrame, kinds: Sequence[str], exact_quantiles: bool = True) -> DataFrame:
    """Counts per customer and category of every attribute of the given kinds."""
    dealt = deal_rows(history, ["customerId"], HISTORY_ROWS_PER_TASK)
    blocks = []
    if "category" in kinds:
        blocks.append(_count_blocks(history_tuples(dealt, ["category"]), F.col("label")))
    banded = [k for k in kinds if k != "category"]
    if {"quantile", "month"} & set(banded):
        tuples = history_tuples(dealt, banded).where(F.col("kind") == "quantile").drop("label")
        blocks.append(_count_blocks(quantile_banded(tuples, exact_quantiles), F.col("label")))
    if {"range", "month"} & set(banded):
        tuples = history_tuples(dealt, banded).where(F.col("kind") == "range").drop("label")
        blocks.append(_count_blocks(range_banded(tuples), F.col("label")))
    return reduce(DataFrame.unionByName, blocks)


def category_features(history: DataFrame) -> DataFrame:
    return history_blocks(history, ("category",))


def quantile_features(history: DataFrame) -> DataFrame:
    return history_blocks(history, ("quantile",))


def range_features(history: DataFrame) -> DataFrame:
    return history_blocks(history, ("range",))


def month_features(history: DataFrame) -> DataFrame:
    return history_blocks(history, ("month",))


def summary_band_features(summary: DataFrame) -> DataFrame:
    """Distinct applications per score band and per contract-count band, labelled with observed limits."""
    keys = ["customerId", "digitalLoanAccountId", "run_date"]
    score = summary.select(*keys, F.lit("ScoreRange").alias("attribute"),
                           F.coalesce(F.col("ScoreRange"), F.lit("NA")).alias("v"),
                           F.coalesce(parse_whole("ScoreRaw"), F.lit(-1).cast("bigint")).alias("x")).distinct()
    limits = score.groupBy("v").agg(F.min("x").alias("__lo"), F.max("x").alias("__hi"))
    score = score.join(limits, "v").withColumn(
        "category", F.concat(F.lit("Summary_"), F.col("v"), F.lit("_Min"), F.col("__lo").cast("string"),
                             F.lit("_Max"), F.col("__hi").cast("string")))
    count = summary.select(*keys, F.lit("NumberOfContract").alias("attribute"),
                           F.coalesce(parse_whole("NumberOfContract"), F.lit(-1).cast("bigint")).alias("x")
                           ).distinct()
    count = range_banded(count).withColumn("category", F.concat(F.lit("Summary_"), F.col("label")))
    both = score.select("customerId", "attribute", "category", "digitalLoanAccountId").unionByName(
        count.select("customerId", "attribute", "category", "digitalLoanAccountId"))
    # Distinct (group, application) first, then a map-side combined count per group.
    return (both.where(F.col("digitalLoanAccountId").isNotNull()).distinct()
            .groupBy("customerId", "attribute", "category").agg(F.count(F.lit(1)).alias("n_applications")))


def all_blocks(history: DataFrame, summary: DataFrame) -> DataFrame:
    """The thirty blocks in long form, for customers of the history; summary blocks have no contract count."""
    blocks = history_blocks(history.where(F.col("customerId").isNotNull()), ("category", "quantile", "range", "month"))
    bands = summary_band_features(summary).join(history.select("customerId"), "customerId", "left_semi")
    return blocks.unionByName(bands.withColumn("n_contracts", F.lit(None).cast("bigint")))


def feature_cells(history: DataFrame, summary: DataFrame) -> DataFrame:
    """All block measures of the customers of the contract history: ``customerId``, ``name``, ``n``.

    Names are ``{attribute}_loanid_{category}`` (distinct applications)
    and ``{attribute}_CBContract_{category}`` (distinct contracts).
    """
    long = all_blocks(history, summary)
    measures = F.array(
        F.struct(F.concat_ws("_", "attribute", F.lit("loanid"), "category").alias("name"),
                 F.col("n_applications").alias("n")),
        F.struct(F.concat_ws("_", "attribute", F.lit("CBContract"), "category").alias("name"),
                 F.col("n_contracts").alias("n")))
    # Every customer of the contract history has category rows, so the pivot already holds the whole spine.
    return long.select("customerId", F.inline(measures)).where(F.col("n").isNotNull())


def customer_feature_matrix(history: DataFrame, summary: DataFrame) -> DataFrame:
    """Wide matrix for small exports: one row per customer, one column per feature, gaps -1.

    Use ``customer_feature_vectors`` where features run into the thousands.
    """
    return pivot_wide(feature_cells(history, summary), ["customerId"], "name", "n", fill=-1)


def feature_dictionary(cells: DataFrame) -> DataFrame:
    """Every feature name with its ``position`` in the vectors, from 0 in order of the names, and its number of customers."""
    names = cells.groupBy("name").agg(F.count(F.lit(1)).alias("n_customers"))
    # One row per feature, so a single ordering is small whatever the number of customers.
    return names.select((F.row_number().over(Window.orderBy("name")) - 1).alias("position"), "name", "n_customers")


def customer_feature_vectors(cells: DataFrame) -> DataFrame:
    """One sparse vector per customer: its features' positions in the dictionary, ascending, and their values.

    A position that is left out is a gap.  ``size`` is the length of the full vector.
    """
    dictionary = feature_dictionary(cells)
    entry = F.struct("position", F.col("n").cast("double").alias("value"))
    # One row per feature: a proven small side, so only positions and values are shuffled.
    vectors = (cells.join(F.broadcast(dictionary.select("name", "position")), "name").groupBy("customerId")
               .agg(F.sort_array(F.collect_list(entry)).alias("entries")))
    size = dictionary.agg(F.count(F.lit(1)).cast("int")).scalar()
    return vectors.select("customerId", size.alias("size"), F.col("entries.position").alias("positions"), F.col("entries.value").alias("values"))


def build_history_category_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct applications and contracts per customer, by the values of descriptive contract attributes."""
    return category_features(read_table(spark, base_dir, "contract_history"))


def build_history_quantile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct applications and contracts per customer, by deciles of amounts and counts."""
    return quantile_features(read_table(spark, base_dir, "contract_history"))


def build_history_range_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct applications and contracts per customer, by equal-width ranges."""
    return range_features(read_table(spark, base_dir, "contract_history"))


def build_history_month_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct applications and contracts per customer, by gaps in months."""
    return month_features(read_table(spark, base_dir, "contract_history"))


def build_summary_band_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct applications per customer, by score band and contract-count band."""
    return summary_band_features(read_table(spark, base_dir, "bureau_summary"))


def read_feature_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_rows(feature_cells(read_table(spark, base_dir, "contract_history"), read_table(spark, base_dir, "bureau_summary")), "feature_cells")


def build_feature_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and positions of all customer features."""
    return feature_dictionary(read_feature_cells(spark, base_dir))


def build_customer_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All thirty blocks as one sparse vector per customer of the contract history."""
    return customer_feature_vectors(read_feature_cells(spark, base_dir))


def build_customer_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All thirty blocks side by side, one row per customer of the contract history, gaps -1."""
    return customer_feature_matrix(read_table(spark, base_dir, "contract_history"),
                                   read_table(spark, base_dir, "bureau_summary"))


# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs above.

HISTORY_CATEGORY_FEATURES_SQL = (
    "WITH t AS (\n"
    + "\nUNION\n".join(
        f"SELECT DISTINCT customerId, digitalLoanAccountId, CBContractCode, run_date, "
        f"coalesce(ContractInstallmentType, 'NA') AS it, '{a}' AS attribute, coalesce({a}, '{d}') AS label "
        f"FROM contract_history"
        for a, d in [(a, "NA") for a in CATEGORY_NA_ATTRIBUTES] + [(a, "-1") for a in CATEGORY_MINUS_ONE_ATTRIBUTES])
    + ")\nSELECT customerId, attribute, it || '_' || label AS category,\n"
    "  count(DISTINCT digitalLoanAccountId) AS n_applications, count(DISTINCT CBContractCode) AS n_contracts\n"
    "FROM t GROUP BY 1, 2, 3")


def _tuples_sql(values: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT DISTINCT customerId, digitalLoanAccountId, CBContractCode, run_date, "
        f"coalesce(ContractInstallmentType, 'NA') AS it, '{a}' AS attribute, {v} AS x FROM contract_history"
        for a, v in values.items())


def _quantile_sql(values: dict[str, str]) -> str:
    return (
        "WITH t AS (" + _tuples_sql(values) + "),\n"
        "e AS (SELECT attribute, list_sort(list_distinct(list_transform(quantile_cont(x, "
        "[0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]), lambda v: round(v, 9)))) AS edges "
        "FROM t GROUP BY 1),\n"
        "b AS (SELECT t.*, edges, greatest(len(list_filter(edges, lambda v: v < t.x)) - 1, 0) AS i "
        "FROM t JOIN e USING (attribute)),\n"
        "l AS (SELECT *, CASE WHEN x <= edges[1] THEN 'nan' ELSE printf('%.2f', round_even(edges[i + 1], 2)) "
        "|| '-' || printf('%.2f', round_even(edges[i + 2], 2)) END AS label FROM b)\n"
        "SELECT customerId, attribute, it || '_' || label AS category, "
        "count(DISTINCT digitalLoanAccountId) AS n_applications, count(DISTINCT CBContractCode) AS n_contracts "
        "FROM l GROUP BY 1, 2, 3")


def _range_sql(values: dict[str, str]) -> str:
    return (
        "WITH t AS (" + _tuples_sql(values) + "),\n"
        "s AS (SELECT attribute, min(x) AS lo, max(x) AS hi FROM t GROUP BY 1),\n"
        "b AS (SELECT t.*, CASE WHEN hi = lo THEN 2 ELSE "
        "(CASE WHEN 5 * (x - lo) > 1 * (hi - lo) THEN 1 ELSE 0 END) + (CASE WHEN 5 * (x - lo) > 2 * (hi - lo) THEN 1 ELSE 0 END)"
        " + (CASE WHEN 5 * (x - lo) > 3 * (hi - lo) THEN 1 ELSE 0 END) + (CASE WHEN 5 * (x - lo) > 4 * (hi - lo) THEN 1 ELSE 0 END)"
        " END AS band FROM t JOIN s USING (attribute)),\n"
        "m AS (SELECT attribute, band, min(x) AS bmin, max(x) AS bmax FROM b GROUP BY 1, 2),\n"
        "l AS (SELECT b.*, ['Very Low', 'Low', 'Medium', 'High', 'Very High'][b.band + 1] || '_Min' || "
        "CAST(bmin AS VARCHAR) || '_Max' || CAST(bmax AS VARCHAR) AS label FROM b JOIN m USING (attribute, band))\n"
        "SELECT customerId, attribute, it || '_' || label AS category, "
        "count(DISTINCT digitalLoanAccountId) AS n_applications, count(DISTINCT CBContractCode) AS n_contracts "
        "FROM l GROUP BY 1, 2, 3")


def _date_sql(c: str) -> str:
    return f"CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE)"


HISTORY_QUANTILE_FEATURES_SQL = _quantile_sql(
    {a: f"coalesce(TRY_CAST({a} AS DOUBLE), -1.0)" for a in QUANTILE_ATTRIBUTES})

HISTORY_RANGE_FEATURES_SQL = _range_sql(
    {a: f"coalesce(TRY_CAST({a} AS BIGINT), -1)" for a in RANGE_ATTRIBUTES})

HISTORY_MONTH_FEATURES_SQL = (
    "SELECT * FROM (" + _range_sql({
        "months_since_last_payment": f"coalesce(date_diff('month', {_date_sql('LastPaymentDate')}, run_date), -1)",
        "guarantee_months": f"coalesce(date_diff('month', {_date_sql('Guarantee_ValidityStartDate')}, "
                            f"{_date_sql('Guarantee_ValidityEndDate')}), -1)"})
    + ")\nUNION ALL\nSELECT * FROM ("
    + _quantile_sql({"months_to_next_payment":
                     f"CAST(coalesce(date_diff('month', {_date_sql('NextPaymentDate')}, run_date), -1) AS DOUBLE)"})
    + ")")

SUMMARY_BAND_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT customerId, digitalLoanAccountId, run_date, coalesce(ScoreRange, 'NA') AS v,
             coalesce(TRY_CAST(ScoreRaw AS BIGINT), -1) AS x FROM bureau_summary),
sl AS (SELECT v, min(x) AS lo, max(x) AS hi FROM s GROUP BY 1),
score AS (SELECT customerId, 'ScoreRange' AS attribute,
            'Summary_' || v || '_Min' || CAST(lo AS VARCHAR) || '_Max' || CAST(hi AS VARCHAR) AS category,
            digitalLoanAccountId FROM s JOIN sl USING (v)),
c AS (SELECT DISTINCT customerId, digitalLoanAccountId, run_date,
        coalesce(TRY_CAST(NumberOfContract AS BIGINT), -1) AS x FROM bureau_summary),
cs AS (SELECT min(x) AS lo, max(x) AS hi FROM c),
cb AS (SELECT c.*, CASE WHEN hi = lo THEN 2 ELSE
         (CASE WHEN 5 * (x - lo) > 1 * (hi - lo) THEN 1 ELSE 0 END) + (CASE WHEN 5 * (x - lo) > 2 * (hi - lo) THEN 1 ELSE 0 END)
       + (CASE WHEN 5 * (x - lo) > 3 * (hi - lo) THEN 1 ELSE 0 END) + (CASE WHEN 5 * (x - lo) > 4 * (hi - lo) THEN 1 ELSE 0 END)
       END AS band FROM c, cs),
cm AS (SELECT band, min(x) AS bmin, max(x) AS bmax FROM cb GROUP BY 1),
cnt AS (SELECT customerId, 'NumberOfContract' AS attribute,
          'Summary_' || ['Very Low', 'Low', 'Medium', 'High', 'Very High'][band + 1] || '_Min' || CAST(bmin AS VARCHAR)
          || '_Max' || CAST(bmax AS VARCHAR) AS category, digitalLoanAccountId FROM cb JOIN cm USING (band)),
u AS (SELECT * FROM score UNION ALL SELECT * FROM cnt)
SELECT customerId, attribute, category, count(DISTINCT digitalLoanAccountId) AS n_applications FROM u GROUP BY 1, 2, 3
"""
