"""Sharding by a weighted hash tree of regions, racks and shards.

Every document descends the tree.  At each level its hash draws one exponential
waiting time per child, divided by the child's weight, and the shortest wins.  A
child's draw depends on the document and the child alone, so when weights change
only documents of the changed subtrees move.  A shard that is added as a region
of its own takes documents from all others and moves none between them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.llm.rows import hash_bucket, running_total
from bureaucraft.sources import read_table

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

# Two regions of two racks with two equal shards each.
EIGHT_SHARDS: Tree = {
    "r0": {"k0": {0: 1.0, 1: 1.0}, "k1": {2: 1.0, 3: 1.0}},
    "r1": {"k0": {4: 1.0, 5: 1.0}, "k1": {6: 1.0, 7: 1.0}},
}


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region of its own."""
    return {**tree, f"r{len(tree)}": {"k0": {shard: weight}}}


def weight_of(node: Mapping | float) -> float:
    return sum(map(weight_of, node.values())) if isinstance(node, Mapping) else float(node)


def _draw(key: Column, path: str, children: Mapping) -> Column:
    """The child with the shortest waiting time for the key; a child without weight never wins."""
    waits = []
    for name, node in children.items():
        if weight_of(node) > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            waits.append(F.struct((-F.log(uniform) / weight_of(node)).alias("wait"), F.lit(name).alias("child")))
    if not waits:
        raise ValueError(f"no child of {path or 'the tree'} has weight")
    return (F.least(*waits) if len(waits) > 1 else waits[0])["child"]


def _first_match(cases: list[tuple[Column, Column]]) -> Column:
    return F.coalesce(*[F.when(condition, value) for condition, value in cases])


def assign_shards(docs: DataFrame, key: str, tree: Tree, prefix: str = "") -> DataFrame:
    """Adds the region, rack and shard that each row's key descends to.  A null key is a key like any other."""
    region, rack, shard = (f"{prefix}{c}" for c in ("region", "rack", "shard"))
    live = {r: {k: s for k, s in racks.items() if weight_of(s) > 0} for r, racks in tree.items() if weight_of(racks) > 0}
    value = F.col(key)
    docs = docs.withColumn(region, _draw(value, "", live))
    docs = docs.withColumn(rack, _first_match([(F.col(region) == r, _draw(value, r, racks)) for r, racks in live.items()]))
    return docs.withColumn(shard, _first_match([
        ((F.col(region) == r) & (F.col(rack) == k), _draw(value, f"{r}/{k}", shards))
        for r, racks in live.items() for k, shards in racks.items()]).cast("int"))


def numbered_in_shards(docs: DataFrame, shard: str, order: Column) -> DataFrame:
    """Adds ``slot``, a gapless number from 0 within each shard, by ascending 64-bit ``order``."""
    placed = docs.withColumn("__order", order).withColumn("__bucket", hash_bucket(F.col("__order")))
    return running_total(placed, [shard], "__bucket", ["__order"], into="slot").drop("__order", "__bucket")


def shard_documents(docs: DataFrame, tree: Tree = EIGHT_SHARDS, grown: Tree | None = None) -> DataFrame:
    """Places documents by ``doc_id``; takes ``doc_id`` and ``text``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law, shard,
    slot, grown_shard (the shard in the ``grown`` tree), region and rack.  A null
    text has no bytes.  Rows that share a doc_id share a shard.
    """
    grown = grown or with_region(tree, sum(len(shards) for racks in tree.values() for shards in racks.values()))
    content = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(content).cast("bigint") + 1).alias("size"),
                        F.crc32(content.cast("binary")).alias("text_crc32"))
    placed = assign_shards(assign_shards(sized, "doc_id", tree), "doc_id", grown, prefix="grown_")
    numbered = numbered_in_shards(placed, "shard", F.xxhash64("doc_id", "text_crc32", "size"))
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack")


def place_in_shards(docs: DataFrame, tree: Tree = EIGHT_SHARDS) -> DataFrame:
    """The documents with the columns shard and slot, by ``doc_id``.

    If ``docs`` is read from files, slots keep the order of the files and of the
    rows in them; otherwise they follow a hash of the row's id and text.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    try:
        packed = docs.select(row, F.col("doc_id"), F.col("_metadata.file_name").alias("__part"), F.col("_metadata.row_index").alias("__order"))
    except AnalysisException:  # not read from files
        hashed = F.xxhash64("doc_id", "text")
        packed = docs.select(row, F.col("doc_id"), hash_bucket(hashed).alias("__part"), hashed.alias("__order"))
    placed = assign_shards(packed, "doc_id", tree)
    numbered = running_total(placed, ["shard"], "__part", ["__order"], into="slot")
    own = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return numbered.select(*own, "shard", "slot")


def build_document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard, slot and next shard of every document."""
    return shard_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
