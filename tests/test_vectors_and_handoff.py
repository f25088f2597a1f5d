"""Sparse customer vectors, percentiles of close values, and CSV files with lines that don't fit."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from bureaucraft.operators import profiling
from bureaucraft.operators.binning import exact_percentiles
from bureaucraft.plans import history_features, ingest
from bureaucraft.sources import read_csv_with_rejects, read_table


def test_vectors_equal_the_wide_matrix(spark, sf001):
    history, summary = read_table(spark, sf001, "contract_history"), read_table(spark, sf001, "bureau_summary")
    few = history.select("customerId").distinct().orderBy("customerId").limit(12)
    history, summary = history.join(few, "customerId", "left_semi"), summary.join(few, "customerId", "left_semi")
    cells = history_features.feature_cells(history, summary)
    wide = {r[0]: list(r)[1:] for r in history_features.customer_feature_matrix(history, summary).collect()}
    vectors = history_features.customer_feature_vectors(cells)
    assert "pivot" not in vectors._jdf.queryExecution().optimizedPlan().toString().lower()
    got = {}
    for r in vectors.collect():
        full = [-1] * r.size
        for position, value in zip(r.positions, r["values"]):
            full[position] = value
        got[r.customerId] = full
    assert len(wide) == 12 and got == wide
    names = [r.name for r in history_features.feature_dictionary(cells).orderBy("position").collect()]
    assert names == sorted(set(names)) and len(names) == len(next(iter(got.values())))


def test_percentiles_of_close_values(spark):
    values = [1_700_000_000 + 7 * (i * 37 % 5003) for i in range(5003)] + [1_700_000_000] * 500
    table = spark.createDataFrame([("a", v) for v in values] + [("b", 3), ("b", None), ("c", None)], "g string, v long")
    fractions = [0.0, 0.1, 0.333, 0.5, 0.99, 1.0]
    got = {r.g: r.percentiles for r in exact_percentiles(table, ["g"], "v", fractions).collect()}
    assert set(got) == {"a", "b"} and got["b"] == [3.0] * 6
    assert np.allclose(got["a"], np.quantile(values, fractions), rtol=1e-12)


def test_lines_that_do_not_fit_are_set_aside(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "people.csv")
    with open(path, "w") as file:  # made up, with four damaged lines
        file.write('id,day,note\n1,2024-01-02,fine\n2,soon,late\n3,2024-01-03\n4,2024-01-04,a,b\nfive,2024-01-05,x\n6,,"a, b"\n')
    schema = StructType().add("id", LongType()).add("day", DateType()).add("note", StringType())
    good, rejected = read_csv_with_rejects(spark, path, schema)
    assert [(r.id, str(r.day), r.note) for r in good.orderBy("id").collect()] == [(1, "2024-01-02", "fine"), (6, "None", "a, b")]
    assert {r.rejected_line for r in rejected.collect()} == {"2,soon,late", "3,2024-01-03", "4,2024-01-04,a,b", "five,2024-01-05,x"}
    assert schema.names == ["id", "day", "note"]


def test_employment_handoff_keeps_every_record(spark, sf001):
    back = ingest.build_employment_handoff(spark, sf001)
    records = read_table(spark, sf001, "employment_records")
    assert back.count() == records.count()
    bad = records.where(F.col("GrossIncome").contains(".")).count()
    assert bad and back.where("rejected_line IS NOT NULL").count() >= bad


def test_density_of_a_constant_column(spark):
    flat = profiling.kernel_density(spark.createDataFrame([(2.0,)] * 5, "v double"), "v", points=4).collect()
    assert len(flat) == 4 and all(r.x == 2.0 and r.density is None for r in flat)


def test_duplicates_in_some_columns_and_in_a_population(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (2, "b", 1), (2, "b", 1)], "k int, v string, w int")
    assert {tuple(r) for r in profiling.duplicate_row_groups(rows, ["k", "v"]).collect()} == {(1, "a", 2), (2, "b", 2)}
    only = spark.createDataFrame([(2,)], "k int")
    assert [tuple(r) for r in profiling.duplicate_keys(rows, ["k"], only).collect()] == [(2, 2, 1)]
