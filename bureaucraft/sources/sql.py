"""Running SQL text over the input tables.

Tables become temporary views under their own names, and SQL runs through
``spark.sql`` with named parameters (``:name``), so a column or table name
can be templated with ``IDENTIFIER(:name)`` instead of string formatting.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from bureaucraft.sources.tables import TABLE_NAMES, read_table


def register_tables(spark: SparkSession, base_dir: str, names: Iterable[str] = TABLE_NAMES) -> list[str]:
    """Registers each table as a temporary view named after it; returns the names."""
    out = []
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
        out.append(name)
    return out


def sql_query(spark: SparkSession, text: str, args: Mapping[str, object] | None = None,
              views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Runs ``text`` (CTEs, derived tables, ordinal GROUP BY all allowed) with named ``args``."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))
