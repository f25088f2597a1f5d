"""Per bureau pull and application: distinct contract counts by category, and amount aggregates.

Contracts of both tables are left-joined to the loan record of their
application and grouped by (run date, application, customer, apply time,
disbursement time).  Instead of one ``COUNT(DISTINCT CASE ...)`` per
category, which Spark expands into one copy of every row per distinct
expression, each contract row is exploded into the category names it
belongs to, reduced to distinct (group, category, contract) triples and
counted, then widened by a single pivot.  The contracts are dealt out by
application before that, so the exploded rows are counted where they arise
and each task holds a fixed number of contracts.  Category names are generated from
the values, so every value found gets its own column; blanks around a value
do not count.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.functions import parse_decimal, parse_iso_date, sanitize_name
from bureaucraft.operators.frames import deal_rows, pivot_wide
from bureaucraft.plans.contracts import read_union
from bureaucraft.session import materialize
from bureaucraft.sources import read_table

GROUP = ["run_date", "startApplyDateTime", "disbursementDateTime", "digitalLoanAccountId", "customerId"]
# History types counted by name; any other non-NULL history type counts as 'Null'.
HISTORY_TYPES = ("Installments", "CreditCards", "NonInstallments", "Utilities")

# A contract row gives up to seven rows to count, so this many fit a task's memory.
CONTRACT_ROWS_PER_TASK = 50_000


def _column_name(category: str) -> str:
    """Whitespace, dots, commas and brackets go; '/' and '-' become '_'."""
    return sanitize_name(re.sub(r"[.,()]", "", category))


def category_names(count_null_history: bool = False) -> Column:
    """The category column names one contract row counts towards."""
    h = F.col("ContractHistoryType")
    history = F.when(h.isin(*HISTORY_TYPES), h)
    other = (h.isNull() | ~h.isin(*HISTORY_TYPES)) if count_null_history else ~h.isin(*HISTORY_TYPES)
    history = history.when(other, F.lit("Null"))
    phase = F.trim("ContractPhaseDesc")
    names = [
        F.concat(F.lit("ContractHistoryType_"), history),
        F.concat(history, F.lit("_"), phase),
        F.concat(F.lit("ContractPhaseDesc_"), phase),
        F.concat(F.lit("ContractStatusDesc_"), F.coalesce(F.trim("ContractStatusDesc"), F.lit("NA"))),
        F.concat(F.lit("ContractTypeDesc_"), F.coalesce(F.trim("ContractTypeDesc"), F.lit("NA"))),
        F.concat(F.lit("RoleDesc_"), F.coalesce(F.trim("RoleDesc"), F.lit("NA"))),
        F.concat(F.lit("CreditPurposeDesc_"), F.coalesce(F.trim("CreditPurposeDesc"), F.lit("NA"))),
    ]
    return F.array_compact(F.array(*names))


def application_contract_profile(union: DataFrame, loans: DataFrame, count_null_history: bool = False) -> DataFrame:
    dealt = deal_rows(union, ["digitalLoanAccountId"], CONTRACT_ROWS_PER_TASK)
    # Repeated loan rows would count every contract row again.
    base = dealt.join(loans.select("digitalLoanAccountId", "startApplyDateTime", "disbursementDateTime").distinct(),
                      "digitalLoanAccountId", "left")
    amount = parse_decimal("FinancedAmount", 38, 2)
    totals = base.groupBy(*GROUP).agg(
        F.count_distinct("CBContractCode").alias("cnt_contracts"),
        F.count_distinct("ProviderCodeEncrypted").alias("distinctprovidercounts"),
        F.sum(F.coalesce(amount, F.lit(0).cast("decimal(38,2)"))).alias("totalFinanceAmount"),
        F.max(amount).alias("maxFinanceAmount"), F.min(amount).alias("minFinanceAmount"),
        F.min(parse_iso_date("FirstPaymentDate")).alias("min_FirstPaymentDate"),
        F.max(parse_iso_date("FirstPaymentDate")).alias("max_FirstPaymentDate"),
        F.sum(F.coalesce(parse_decimal("FlagCardUsed", 38, 2), F.lit(0).cast("decimal(38,2)"))).alias("flagCardUsed_count"))
    triples = (base.where(F.col("CBContractCode").isNotNull())
               .select(*GROUP, "CBContractCode", F.explode(category_names(count_null_history)).alias("category"))
               .distinct())
    counts = triples.groupBy(*GROUP, "category").agg(F.count(F.lit(1)).alias("n"))
    wide = pivot_wide(counts, GROUP, "category", "n", clean=_column_name)
    renamed = wide.select(*[F.col(k).alias(f"__k_{k}") for k in GROUP],
                          *[F.col(f"`{c}`") for c in wide.columns if c not in GROUP])
    null_safe = [totals[k].eqNullSafe(renamed[f"__k_{k}"]) for k in GROUP]
    joined = totals.join(renamed, null_safe, "left")
    counts = [c for c in wide.columns if c not in GROUP]
    # The category columns are built as SQL text in one call (there can be hundreds).
    return materialize(joined.selectExpr(*[f"`{c}`" for c in totals.columns],
                                         *[f"CAST(coalesce(`{c}`, 0) AS BIGINT) AS `{c}`" for c in counts]))


def build_application_contract_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct contracts per category, provider count and amount aggregates per pull and application."""
    return application_contract_profile(read_union(spark, base_dir), read_table(spark, base_dir, "loan_master"))
