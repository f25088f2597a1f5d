"""From raw documents to shards of a training corpus.

Each stage takes (spark, docs, base_dir) and returns the documents it passes on;
its result is written as Parquet and read again as the next stage's input.

    python corpus_pipeline.py BASE_DIR OUTPUT_PATH
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from bureaucraft.llm.decontamination import drop_leaked_documents
from bureaucraft.llm.near_duplicates import drop_near_duplicates
from bureaucraft.llm.quality_votes import drop_poor_documents
from bureaucraft.llm.rows import stored
from bureaucraft.llm.shard_tree import place_in_shards
from bureaucraft.llm.source_mix import in_mix_order
from bureaucraft.sources import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return drop_poor_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked_documents(docs, read_table(spark, base_dir, "benchmark", ["item_id", "text"]))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, in an order that gives every source its target share from the start."""
    return in_mix_order(docs)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with their shard and slot; slots follow the mix."""
    return place_in_shards(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_unleaked),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, base_dir)


if __name__ == "__main__":
    from bureaucraft.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.partitionBy("shard").parquet(sys.argv[2])
