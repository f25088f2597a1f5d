"""Input tables.

Each table is one Parquet dataset below a base folder, ``{base}/{name}.parquet``.
Reads are lazy: Catalyst prunes the columns a job never touches and pushes
filters on bare columns into the Parquet scan, so callers simply select and
filter what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bureaucraft.session import materialize

REJECTED_LINE = "rejected_line"

# The lender's and the bureau's tables, by the names used throughout the package.
TABLE_NAMES = (
    "loan_master",
    "loan_delinquency",
    "dpd_snapshots",
    "granted_contracts",
    "notgranted_contracts",
    "bureau_summary",
    "employment_records",
    "customer_details",
    "leased_goods",
    "contract_guarantees",
    "contract_history",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
               schema: StructType | None = None) -> DataFrame:
    """Read one table, whole or projected onto ``columns``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, base_dir, n) for n in names)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, null_value: str = "") -> DataFrame:
    """Read a CSV hand-off file with a header.

    With a schema the read is typed and fails on malformed rows; without one the
    types are inferred (a second pass over the file).  ``null_value`` is
    explicit so an empty field and the text ``NA`` are not confused.
    """
    reader = spark.read.option("header", True).option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_with_rejects(spark: SparkSession, path: str, schema: StructType, null_value: str = "") -> tuple[DataFrame, DataFrame]:
    """Rows of a headed CSV file that fit the schema, and the text of those that do not (``rejected_line``).

    Lines with too many or too few fields, or with a value of another type, are set
    aside instead of stopping the read.  The file is parsed once, in full.
    """
    with_line = StructType([*schema, StructField(REJECTED_LINE, StringType())])
    lines = materialize(spark.read.option("header", True).option("nullValue", null_value).option("mode", "PERMISSIVE")
                        .option("columnPruning", False).option("columnNameOfCorruptRecord", REJECTED_LINE).schema(with_line).csv(path))
    rejected = F.col(REJECTED_LINE).isNotNull()
    return lines.where(~rejected).drop(REJECTED_LINE), lines.where(rejected).select(REJECTED_LINE)


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """Overwrite ``path`` with a headed CSV; one file per partition."""
    df.write.mode("overwrite").option("header", True).option("nullValue", null_value).csv(path)

