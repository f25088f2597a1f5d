"""Whether the lender's and the bureau's tables fit together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.sources import read_table

# From table, its column, to table, the column there.
LINKS = (
    ("loan_master", "crifApplicationId", "bureau_summary", "crifApplicationId"),
    ("granted_contracts", "crifApplicationId", "bureau_summary", "crifApplicationId"),
    ("notgranted_contracts", "crifApplicationId", "bureau_summary", "crifApplicationId"),
    ("employment_records", "crifApplicationId", "bureau_summary", "crifApplicationId"),
    ("bureau_summary", "digitalLoanAccountId", "loan_master", "digitalLoanAccountId"),
    ("loan_delinquency", "loanAccountNumber", "loan_master", "loanAccountNumber"),
    ("dpd_snapshots", "loanAccountNumber", "loan_master", "loanAccountNumber"),
    ("loan_master", "loanAccountNumber", "loan_delinquency", "loanAccountNumber"),
    ("contract_guarantees", "CBContractCode", "granted_contracts", "CBContractCode"),
    ("contract_history", "CBContractCode", "granted_contracts", "CBContractCode"),
    ("loan_master", "customerId", "customer_details", "custId"),
)


def unmatched(rows: DataFrame, partners: DataFrame) -> DataFrame:
    """Rows and ids of ``rows`` (one column, ``id``) without an equal id in ``partners``.

    Ids are counted first, so a frequent id is one row in the join.
    """
    ids = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    known = partners.where("id IS NOT NULL").distinct().withColumn("known", F.lit(True))
    orphan = F.col("id").isNotNull() & F.col("known").isNull()
    return ids.join(known, "id", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("n_orphan_rows"), F.count(F.when(orphan, 1)).alias("n_orphan_ids"))


def build_table_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every link between two tables: rows, missing ids, and rows and ids without a partner.

    A number is compared with text as a number, so leading zeros don't matter; other ids are compared as they are.
    """
    reports = []
    for source, column, target, key in LINKS:
        rows, partners = read_table(spark, base_dir, source, [column]), read_table(spark, base_dir, target, [key])
        kind = rows.schema[0].dataType
        same = rows.schema[0].dataType == partners.schema[0].dataType
        found = F.col(key) if same else F.col(key).try_cast(kind)
        reports.append(unmatched(rows.select(F.col(column).alias("id")), partners.select(found.alias("id"))).select(
            F.lit(source).alias("from_table"), F.lit(column).alias("column_name"), F.lit(target).alias("to_table"), "*"))
    return reduce(DataFrame.unionByName, reports)


def _link_sql(source: str, column: str, target: str, key: str) -> str:
    match = "TRY_CAST(custId AS BIGINT)" if key == "custId" else key
    orphan = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {match} FROM {target} WHERE {match} IS NOT NULL)"
    return (f"SELECT '{source}' AS from_table, '{column}' AS column_name, '{target}' AS to_table, count(*) AS n_rows, "
            f"count(*) - count({column}) AS n_null, count(*) FILTER ({orphan}) AS n_orphan_rows, "
            f"count(DISTINCT {column}) FILTER ({orphan}) AS n_orphan_ids FROM {source}")


# Reference SQL (DuckDB dialect) over the input tables, used to test the job above.
TABLE_RECONCILIATION_SQL = " UNION ALL ".join(_link_sql(*link) for link in LINKS)
