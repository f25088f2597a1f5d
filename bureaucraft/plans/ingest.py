"""Validation of raw granted-contract rows on load.

Rows are read with the declared schema (an input with columns the schema
does not declare is rejected), checked, and routed: clean rows to the clean
table, failing rows with the sorted names of their failed checks to a
quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from bureaucraft.functions import parse_iso_date
from bureaucraft.session import new_run_folder
from bureaucraft.sources import read_csv_with_rejects, read_table, write_csv
from bureaucraft.sources.tables import table_path

# Column order of the granted-contracts table; every column is text except run_date.
GRANTED_COLUMNS = (
    "digitalLoanAccountId", "crifApplicationId", "customerId", "processEngineGuid", "requestGuid",
    "ContractHistoryType", "CBContractCode", "ContractEndDate", "ContractPhase", "ContractPhaseDesc",
    "ContractStartDate", "ContractStatus", "ContractStatusDesc", "ContractType", "ContractTypeDesc", "Currency",
    "CurrencyDesc", "LastUpdateDate", "OriginalCurrency", "OriginalCurrencyDesc", "ProviderCodeEncrypted",
    "ProviderContractNo", "ReferenceNo", "Role", "RoleDesc", "BilledAmount", "BoardResolutionFlag",
    "BoardResolutionFlagDesc", "CancellationDate", "CardReferenceCode", "ChargedAmount", "CreditLimit",
    "CreditPurpose", "CreditPurposeDesc", "FinancedAmount", "FirstPaymentDate", "FlagCardUsed", "HolderLiability",
    "HolderLiabilityDesc", "InstallmentType", "InstallmentTypeDesc", "InstallmentsNumber", "LastChargeDate",
    "LastPaymentAmount", "LastPaymentDate", "MinPaymentIndicator", "MinPaymentIndicatorDesc",
    "MinPaymentPercentage", "MonthlyPaymentAmount", "NextPayment", "NextPaymentDate", "OutstandingBalance",
    "OutstandingBalanceUnbilled", "OutstandingPaymentsNumber", "OverallCreditLimit", "OverdueDays",
    "OverdueDaysDesc", "OverduePaymentsAmount", "OverduePaymentsNumber", "PaymentMethod", "PaymentMethodDesc",
    "PaymentPeriodicity", "PaymentPeriodicityDesc", "PremiumCard", "PremiumCardDesc", "ReorganizedCreditCode",
    "ReorganizedCreditCodeDesc", "ServicesLinesNo", "TimesCardUsed", "TransactionType", "TransactionTypeDesc",
    "Utilization", "LinkedSubject_CBSubjectCode", "LinkedSubject_Name", "LinkedSubject_Role",
    "LinkedSubject_RoleDesc", "Note_TypeDesc", "Note_Text", "Note_Type", "run_date",
)
GRANTED_SCHEMA = StructType([StructField(c, DateType() if c == "run_date" else StringType()) for c in GRANTED_COLUMNS])

# Types of the employment records in a CSV hand-off; all other columns keep theirs.
EMPLOYMENT_TYPES = {"GrossIncome": LongType(), "DateHiredFrom": DateType(), "DateHiredTo": DateType(), "LastUpdateDate": DateType()}

# Number columns that must not hold an empty string.
NUMBER_COLUMNS = (
    "BilledAmount", "ChargedAmount", "CreditLimit", "FinancedAmount", "FlagCardUsed", "InstallmentsNumber",
    "LastPaymentAmount", "MonthlyPaymentAmount", "NextPayment", "OutstandingBalance", "OutstandingBalanceUnbilled",
    "OutstandingPaymentsNumber", "OverallCreditLimit", "OverduePaymentsAmount", "OverduePaymentsNumber",
    "ServicesLinesNo", "TimesCardUsed",
)


def read_declared(spark: SparkSession, path: str, schema: StructType = GRANTED_SCHEMA) -> DataFrame:
    """Reads ``path`` with ``schema``; raises when the files carry undeclared columns."""
    found = spark.read.parquet(path).schema.fieldNames()
    extra = [c for c in found if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"unexpected columns in {path}: {extra}")
    return spark.read.schema(schema).parquet(path)


def failed_checks(df: DataFrame) -> Column:
    start = parse_iso_date("ContractStartDate")
    checks = [
        ("null_contract_code", F.col("CBContractCode").isNull()),
        ("blank_number", F.exists(F.array(*[F.col(c) for c in NUMBER_COLUMNS]), lambda v: F.coalesce(v == "", F.lit(False)))),
        ("bad_start_date", F.col("ContractStartDate").isNotNull() & start.isNull()),
        ("start_after_enquiry", F.coalesce(start > F.col("run_date"), F.lit(False))),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def validate(df: DataFrame) -> DataFrame:
    return df.withColumn("reasons", failed_checks(df))


def ingest(spark: SparkSession, path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    checked = validate(read_declared(spark, path))
    bad = F.size("reasons") > 0
    checked.where(~bad).drop("reasons").write.mode("overwrite").parquet(clean_path)
    (checked.where(bad).select("digitalLoanAccountId", "crifApplicationId", "run_date", "CBContractCode", "reasons")
     .write.mode("overwrite").parquet(quarantine_path))
    return spark.read.parquet(quarantine_path)


def build_employment_handoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hands the employment records over as CSV and reads them back with typed columns.

    Lines that don't fit, such as incomes with a fraction, come back as text in ``rejected_line``.
    """
    path = new_run_folder(spark, "employment_handoff")
    records = read_table(spark, base_dir, "employment_records")
    write_csv(records, path, null_value="\\N")
    schema = StructType([StructField(f.name, EMPLOYMENT_TYPES.get(f.name, f.dataType)) for f in records.schema])
    good, rejected = read_csv_with_rejects(spark, path, schema, null_value="\\N")
    return good.unionByName(rejected, allowMissingColumns=True)


def build_contract_ingest_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality checks; the last routes failing rows to a quarantine table."""
    folder = new_run_folder(spark, "contract_ingest")
    return ingest(spark, table_path(base_dir, "granted_contracts"), f"{folder}/clean", f"{folder}/quarantine")


# Reference SQL (DuckDB dialect) over the input tables, used to test the job above.

CONTRACT_INGEST_VALIDATION_SQL = (
    "WITH c AS (SELECT digitalLoanAccountId, crifApplicationId, run_date, CBContractCode, "
    "list_sort(list_filter(["
    "CASE WHEN CBContractCode IS NULL THEN 'null_contract_code' END, "
    "CASE WHEN " + " OR ".join(f"coalesce({c} = '', false)" for c in NUMBER_COLUMNS) + " THEN 'blank_number' END, "
    "CASE WHEN ContractStartDate IS NOT NULL AND TRY_STRPTIME(ContractStartDate, '%Y-%m-%d') IS NULL "
    "THEN 'bad_start_date' END, "
    "CASE WHEN CAST(TRY_STRPTIME(ContractStartDate, '%Y-%m-%d') AS DATE) > run_date THEN 'start_after_enquiry' END"
    "], lambda x: x IS NOT NULL)) AS reasons FROM granted_contracts) "
    "SELECT * FROM c WHERE len(reasons) > 0")
