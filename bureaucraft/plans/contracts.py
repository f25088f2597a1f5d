"""The bureau contract union and the consumer-contract selection.

Granted contracts (80 columns) and not-granted credit requests (31 columns)
are combined into one 82-column table tagged by ``SOURCE``; not-granted rows
get NULL for the columns they lack and granted rows a NULL
``ContractRequestDate``.  Consumer contracts are the union rows held as
borrower or co-borrower on instalment or card histories whose business type
is consumer or unknown, with the three rule classifications attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.operators.frames import union_aligned
from bureaucraft.plans import rules
from bureaucraft.session import new_run_folder
from bureaucraft.sources import read_table

GRANTED_TAG = "granted"
NOT_GRANTED_TAG = "nongranted"
CONTRACT_KEY = ["digitalLoanAccountId", "crifApplicationId", "run_date", "CBContractCode"]
ROW_ID = ["digitalLoanAccountId", "crifApplicationId", "run_date", "CBContractCode", "SOURCE"]

# History types and roles that a consumer contract may have (missing counts as allowed).
CONSUMER_HISTORY_TYPES = ("Installments", "CreditCards")
CONSUMER_ROLES = ("Borrower", "Co-Borrower")
CONSUMER_BUSINESS_TYPES = ("B2C", "Unknown")


def contract_union(granted: DataFrame, notgranted: DataFrame) -> DataFrame:
    """All granted and not-granted contract rows, repeats kept, 82 columns."""
    columns = list(granted.columns) + [c for c in notgranted.columns if c not in granted.columns] + ["SOURCE"]
    return union_aligned([granted, notgranted], tag_col="SOURCE", tags=[GRANTED_TAG, NOT_GRANTED_TAG],
                         columns=columns)


def consumer_contract_rows(union: DataFrame) -> DataFrame:
    """Classified union rows that pass the consumer filter (repeats kept)."""
    hist = F.col("ContractHistoryType")
    role = F.col("RoleDesc")
    classified = rules.classify_contracts(union)
    return classified.where(
        (hist.isNull() | hist.isin(*CONSUMER_HISTORY_TYPES))
        & (role.isNull() | role.isin(*CONSUMER_ROLES))
        & F.col("BusinessType").isin(*CONSUMER_BUSINESS_TYPES)
    )


def consumer_contracts(union: DataFrame) -> DataFrame:
    """Distinct consumer contract rows with Repaymentcategory, BusinessType and loan_segment."""
    return consumer_contract_rows(union).distinct()


def consumer_pairs(union: DataFrame) -> DataFrame:
    """Distinct (digitalLoanAccountId, crifApplicationId) pairs that hold a consumer contract."""
    return consumer_contract_rows(union).select("digitalLoanAccountId", "crifApplicationId").distinct()


def read_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract_union(read_table(spark, base_dir, "granted_contracts"),
                          read_table(spark, base_dir, "notgranted_contracts"))


def build_repayment_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contract row of the granted/not-granted union with its rule classification."""
    u = read_union(spark, base_dir)
    return u.select(*ROW_ID, "ContractPhaseDesc", "ContractStatusDesc",
                    rules.repayment_category().alias("Repaymentcategory"))


def build_business_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contract row of the granted/not-granted union with its rule classification."""
    u = read_union(spark, base_dir)
    return u.select(*ROW_ID, "ContractTypeDesc", "CreditPurposeDesc", "ContractHistoryType",
                    rules.business_type().alias("BusinessType"))


def build_loan_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contract row of the granted/not-granted union with its rule classification."""
    u = read_union(spark, base_dir)
    return u.select(*ROW_ID, "ContractTypeDesc", rules.loan_segment().alias("loan_segment"))


def build_consumer_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct borrower contracts on instalment/card histories that are consumer or unknown business..."""
    return consumer_contracts(read_union(spark, base_dir))


def write_contract_union(union: DataFrame, path: str) -> DataFrame:
    """Writes the union as Parquet and returns the written table."""
    union.write.mode("overwrite").parquet(path)
    return union.sparkSession.read.parquet(path)


def build_contract_union_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the 82-column contract union below the checkpoint root and reads it back."""
    path = new_run_folder(spark, "contract_union")
    return write_contract_union(read_union(spark, base_dir), path)


# Reference SQL (DuckDB dialect) over the input tables, used to test the rule jobs above.

_UNION_KEYS_SQL = """
WITH u AS (
  SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode, 'granted' AS SOURCE,
    ContractPhaseDesc, ContractStatusDesc, ContractTypeDesc, CreditPurposeDesc, ContractHistoryType
  FROM granted_contracts
  UNION ALL
  SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode, 'nongranted',
    ContractPhaseDesc, NULL, ContractTypeDesc, NULL, NULL
  FROM notgranted_contracts)
"""

REPAYMENT_CATEGORY_SQL = _UNION_KEYS_SQL + """
SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode, SOURCE, ContractPhaseDesc, ContractStatusDesc,
  CASE
    WHEN ContractPhaseDesc = 'Active' AND coalesce(ContractStatusDesc, '') = '' THEN 'Neutral'
    WHEN ContractPhaseDesc = 'Active' AND ContractStatusDesc IN ('Pre-Activated', 'Foreclosure') THEN 'Good'
    WHEN ContractPhaseDesc = 'Closed' AND coalesce(ContractStatusDesc, '') = '' THEN 'Good'
    WHEN ContractPhaseDesc = 'Closed in advance'
         AND (coalesce(ContractStatusDesc, '') = '' OR ContractStatusDesc = 'Foreclosure') THEN 'Good'
    WHEN ContractStatusDesc IN ('Debt Assumption', 'Repossessed') THEN 'Neutral'
    WHEN ContractStatusDesc IN (""" + ", ".join("'" + s.replace("'", "''") + "'" for s in rules.BAD_STATUSES) + """) THEN 'Bad'
    ELSE 'Unknown' END AS Repaymentcategory
FROM u
"""

BUSINESS_TYPE_SQL = _UNION_KEYS_SQL + """
SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode, SOURCE, ContractTypeDesc, CreditPurposeDesc,
  ContractHistoryType,
  CASE
    WHEN ContractTypeDesc IN (""" + ", ".join("'" + s + "'" for s in rules.CONSUMER_TYPES) + """)
      OR (ContractTypeDesc IN ('Term Loan', 'Loan Line') AND NOT starts_with(CreditPurposeDesc, 'Small and Medium Enterprise Loans'))
      OR (ContractTypeDesc <> 'Business Loan' AND (starts_with(CreditPurposeDesc, 'Loans to Individual')
          OR CreditPurposeDesc IN ('Microfinance Loans', 'Other Agricultural Credit')))
      OR (ContractTypeDesc = 'Term Loan' AND CreditPurposeDesc IS NULL
          AND (ContractHistoryType = 'Installments' OR ContractHistoryType IS NULL))
      OR CreditPurposeDesc IN (""" + ", ".join(f"'{p}'" for p in rules.CONSUMER_PURPOSES) + """)
      OR ContractHistoryType = 'CreditCards' THEN 'B2C'
    WHEN ContractTypeDesc IN ('Business Loan', 'Real estate leasing', 'Equipment leasing')
      OR """ + " OR ".join(f"starts_with(CreditPurposeDesc, '{p}')" for p in rules.BUSINESS_PURPOSE_PREFIXES) + """
      THEN 'B2B'
    ELSE 'Unknown' END AS BusinessType
FROM u
"""

LOAN_SEGMENT_SQL = _UNION_KEYS_SQL + """
SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode, SOURCE, ContractTypeDesc,
  CASE """ + " ".join(f"WHEN ContractTypeDesc = '{t}' THEN '{seg}'" for t, seg in rules.LOAN_SEGMENTS) + """
    ELSE 'Other Loans' END AS loan_segment
FROM u
"""
