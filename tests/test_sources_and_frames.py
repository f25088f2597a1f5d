"""Table reads, SQL with parameters, CSV round trips, unions and per-key selection."""

import os
import tempfile

from pyspark.sql import functions as F

from bureaucraft.operators.frames import one_row_per_key, rank_recency, union_aligned
from bureaucraft.plans.contracts import contract_union
from bureaucraft.sources import read_csv, read_table, register_tables, sql_query, write_csv


def test_sql_query_with_identifier_parameter(spark, sf001):
    register_tables(spark, sf001, ["loan_master"])
    got = sql_query(spark, "SELECT IDENTIFIER(:col) AS v, count(*) AS n FROM loan_master GROUP BY 1 ORDER BY 1",
                    args={"col": "new_loan_type"}).collect()
    direct = read_table(spark, sf001, "loan_master").groupBy("new_loan_type").count().orderBy("new_loan_type").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in direct]


def test_csv_round_trip_keeps_blank_and_null_apart(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", "NA")], "k string, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    write_csv(df, path, null_value="\\N")
    back = read_csv(spark, path, schema="k string, v string", null_value="\\N")
    assert sorted(tuple(r) for r in back.collect()) == [("a", ""), ("b", None), ("c", "NA")]


def test_contract_union_shape(spark, sf001):
    g = read_table(spark, sf001, "granted_contracts")
    n = read_table(spark, sf001, "notgranted_contracts")
    u = contract_union(g, n)
    assert len(u.columns) == 82 and u.columns[-2:] == ["ContractRequestDate", "SOURCE"]
    assert u.count() == g.count() + n.count()
    assert u.where((F.col("SOURCE") == "granted") & F.col("ContractRequestDate").isNotNull()).count() == 0
    assert u.where((F.col("SOURCE") == "nongranted") & F.col("BilledAmount").isNotNull()).count() == 0


def test_union_aligned_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 3.0)], "id long, b double")
    got = union_aligned([a, b], tag_col="src", tags=["A", "B"]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "x", "A", None), (2, None, "B", 3.0)]


def test_one_row_per_key_is_deterministic_and_null_keyed(spark):
    rows = [("k", 1, "b"), ("k", 2, "a"), (None, 5, "z"), (None, 4, "y"), ("j", 1, "q")]
    df = spark.createDataFrame(rows, "key string, t long, v string")
    newest = sorted((tuple(r) for r in one_row_per_key(df, ["key"], [F.col("t")], newest=True).collect()),
                    key=repr)
    assert newest == sorted([("k", 2, "a"), (None, 5, "z"), ("j", 1, "q")], key=repr)
    again = sorted((tuple(r) for r in one_row_per_key(df.repartition(3), ["key"], [F.col("t")], newest=True)
                    .collect()), key=repr)
    assert again == newest


def test_rank_recency_orders_are_reverses(spark):
    rows = [("c1", "2023-01-01", "r1"), ("c1", "2023-01-01", "r2"), ("c1", "2023-02-01", "r0"), ("c2", "2023-01-05", "r9")]
    df = spark.createDataFrame(rows, "customerId string, run_date string, crif string")
    got = {(r.customerId, r.crif): (r.rank_newest, r.rank_oldest)
           for r in rank_recency(df, ["customerId"], ["run_date", "crif"]).collect()}
    assert got == {("c1", "r0"): (1, 3), ("c1", "r2"): (2, 2), ("c1", "r1"): (3, 1), ("c2", "r9"): (1, 1)}
