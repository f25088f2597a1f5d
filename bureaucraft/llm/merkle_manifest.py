"""Merkle manifest of a dataset: one root digest, and for every row the proof that leads to it.

Rows become leaves of one tree per group, in the order of their ids; the groups'
roots, in the order of the groups, become leaves of the tree above.  At each level
the children of a parent are spread into one column per slot by conditional
aggregates.  The columns in a row hash to the parent; without the own slot's column
they are the siblings that a proof needs.

Several levels are climbed after one shuffle: rows are placed by blocks of
neighbours, and one sort serves the parents of all levels inside a block.  Only one
row per block goes on to the next levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaucraft.llm.rows import running_total, stored

FANOUT = 2
BLOCK_LEVELS = 8  # levels climbed after one shuffle
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated texts; null texts are left out."""
    return F.sha2(F.concat_ws("", *texts).cast("binary"), 256)


def row_digest(fields: Sequence[str]) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its value, or ``-`` if null.

    The lengths keep rows apart whose fields only run together to the same text.
    """
    values = [F.col(f"`{f}`").cast("string") for f in fields]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``position``, a gapless number from 0 within each tree by ``order``, and ``width``, the tree's size."""
    ranged = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest_leaves")
    width = ranged.groupBy("tree").agg(F.count(F.lit(1)).alias("width"))
    return running_total(ranged, ["tree"], "part", order, into="position").drop("part").join(width, "tree")


def _climb(nodes: DataFrame, fanout: int, most: int) -> DataFrame:
    """Adds ``path``, the siblings before and after each node up to its tree's root, and ``top``, that root.

    Takes tree, position, width and digest; ``most`` is the largest width.
    """
    levels = 1
    while levels < BLOCK_LEVELS and fanout ** levels < most:
        levels += 1
    size = fanout ** levels
    slots = [F.floor(F.col("position") / fanout ** level) % fanout for level in range(levels)]
    block = F.floor(F.col("position") / size)
    nodes = nodes.select("*", block.alias("block"), *[s.alias(f"slot{i}") for i, s in enumerate(slots)], F.col("digest").alias("top"))
    nodes = nodes.repartition("tree", "block")
    path = []
    for level in range(levels):
        # Each level's parents are a prefix of the sort order of the level below, so rows are sorted once.
        parent = Window.partitionBy("tree", "block", *[f"slot{i}" for i in range(levels - 1, level, -1)])
        own, children = F.col(f"slot{level}"), [f"child{level}_{i}" for i in range(fanout)]
        nodes = nodes.select("*", *[F.max(F.when(own == i, F.col("top"))).over(parent).alias(c) for i, c in enumerate(children)])
        climbs = F.col("width") > fanout ** level  # a tree is done once one node remains
        nodes = nodes.withColumn("top", F.when(climbs, digest_of(*map(F.col, children))).otherwise(F.col("top")))
        path.append(F.when(climbs, F.struct(F.concat_ws("", *[F.when(own > i, F.col(c)) for i, c in enumerate(children)]).alias("before"),
                                            F.concat_ws("", *[F.when(own < i, F.col(c)) for i, c in enumerate(children)]).alias("after"))))
    nodes = nodes.withColumn("path", F.array_compact(F.array(*path)))
    # Stored, as the tops and the rows themselves are both read from here.
    nodes = stored(nodes.drop(*[c for c in nodes.columns if c.startswith(("slot", "child"))]), "manifest_blocks")
    if size >= most:
        return nodes.drop("block")
    above = nodes.where(F.col("position") % size == 0).select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("width") / size).alias("width"), F.col("top").alias("digest"))
    above = _climb(above, fanout, -(-most // size)).select(
        "tree", F.col("position").alias("block"), F.col("path").alias("rest"), F.col("top").alias("tree_top"))
    return (nodes.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest")).withColumn("top", F.col("tree_top"))
            .drop("block", "rest", "tree_top"))


def prove(nodes: DataFrame, order: Sequence[str], fanout: int = FANOUT) -> DataFrame:
    """Builds one Merkle tree per value of ``tree`` over ``digest``, ascending by ``order`` (nulls first).

    Adds ``path`` and ``top``.  Every ``fanout`` consecutive nodes hash to one parent,
    the last parent of a level taking what is left, until one node remains.
    """
    numbered = _numbered(nodes, order)
    most = numbered.agg(F.max("width")).first()[0] or 1
    return _climb(numbered, fanout, most).drop("position", "width")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest_of(level["before"], node, level["after"]))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on the path, level by level, from left to right."""
    return digest_of(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def manifest(docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, key: str = "doc_id", group: str = "lang",
             received: Mapping[str, str] | None = None, fanout: int = FANOUT) -> DataFrame:
    """Leaf, group root, root and proof of every row, and whether the row as received still leads to the root.

    ``received`` names, for some of the fields, the column that holds the value to be
    checked; other fields are checked as they are.  Returns the key, leaf, subroot,
    root, proof_sha256 (digest of the siblings), folded_root, verified and path.

    A null group is a group of its own, before all others; rows without a key come
    first in their group.  Rows that share a key are ordered by their digest, so equal
    rows are leaves of their own.  Columns that are not fields don't matter.  A table
    without rows has no root and gives no rows.
    """
    checked = [(received or {}).get(f, f) for f in fields]
    leaf = row_digest(fields)
    # The marks keep a null group apart from an empty name, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = docs.select(F.col(key).alias("key"), tree.alias("tree"), leaf.alias("digest"),
                         F.when(~_unchanged(fields, checked), row_digest(checked)).alias("changed"))
    proved = prove(leaves, ["key", "digest"], fanout)
    roots = proved.groupBy("tree").agg(F.first("top").alias("digest"))
    roots = prove(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], fanout)
    proved = proved.join(roots.select(F.col("name").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root")), "tree")
    proved = proved.withColumn("path", F.concat("path", "rest"))
    found = fold(F.coalesce("changed", "digest"), F.col("path"))
    return (proved.withColumn("folded_root", found)
            .select(F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                    siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified"), "path"))


def _unchanged(fields: Sequence[str], checked: Sequence[str]) -> Column:
    """Whether every field that is checked in another column has the same value there."""
    same = F.lit(True)
    for field, other in zip(fields, checked):
        if field != other:
            same &= F.col(f"`{field}`").eqNullSafe(F.col(f"`{other}`"))
    return same
