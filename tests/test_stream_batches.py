"""Small files share a micro-batch, and streams keep no more state than they need."""

import os

from bureaucraft.plans.contracts import consumer_contracts, contract_union
from bureaucraft.sources import read_table
from bureaucraft.streaming import jobs


def _run(spark, sf001, tmp_path, start, *names):
    """Streams the tables from four files each; returns the checkpoint folder."""
    for name in names:
        read_table(spark, sf001, name).limit(400).repartition(4).write.parquet(f"{tmp_path}/in/{name}.parquet")
    start(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    return f"{tmp_path}/checkpoint"


def _batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


def test_enquiry_files_share_a_batch(spark, sf001, tmp_path):
    assert _batches(_run(spark, sf001, tmp_path, jobs.start_enquiry_stream_features, "bureau_summary")) == 1


def test_snapshot_files_share_a_batch(spark, sf001, tmp_path):
    assert _batches(_run(spark, sf001, tmp_path, jobs.start_dpd_stream_alerts, "dpd_snapshots")) == 1


def test_contract_table_is_the_only_state(spark, sf001, tmp_path):
    checkpoint = _run(spark, sf001, tmp_path, jobs.start_contract_state_upsert, "granted_contracts")
    assert _batches(checkpoint) == 1 and not os.path.exists(f"{checkpoint}/state")


def test_contract_files_share_a_batch(spark, sf001, tmp_path):
    checkpoint = _run(spark, sf001, tmp_path, jobs.start_contract_stream_classification, "granted_contracts", "notgranted_contracts")
    assert _batches(checkpoint) == 1


def test_alerts_and_enquiries_need_no_state_stores(spark, sf001, tmp_path):
    for start, name in ((jobs.start_dpd_stream_alerts, "dpd_snapshots"), (jobs.start_enquiry_stream_features, "bureau_summary")):
        assert not os.path.exists(f"{_run(spark, sf001, tmp_path / name, start, name)}/state")


def test_contracts_of_earlier_batches_are_not_added_again(spark, sf001, tmp_path):
    start, names = jobs.start_contract_stream_classification, ("granted_contracts", "notgranted_contracts")
    checkpoint = _run(spark, sf001, tmp_path, start, *names)
    once = spark.read.parquet(f"{tmp_path}/out").count()
    for name in names:
        read_table(spark, sf001, name).limit(600).write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")
    start(spark, f"{tmp_path}/in", f"{tmp_path}/out", checkpoint).awaitTermination()
    rows = spark.read.parquet(f"{tmp_path}/out").drop("version", jobs.ROW_DIGEST)
    expected = consumer_contracts(contract_union(*[read_table(spark, f"{tmp_path}/in", name) for name in names]))
    assert once < rows.count() == expected.count() and rows.exceptAll(expected).isEmpty()
    assert not os.path.exists(f"{checkpoint}/state")
