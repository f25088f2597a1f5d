"""Mixing sources to target weights with proportionate-fair (Pfair) scheduling.

Each source's documents are cut into blocks of equal text size.  Block ``j`` of a
source with weight ``w`` is released at slot ``floor(j / w)`` and due at
``ceil((j + 1) / w)``; the earliest deadline goes first.  In every prefix of the
schedule each source is then within one block of its share.

Weights are whole shares of a frame of slots, so one frame is scheduled and
repeats: a block's slot follows from its number, for any amount of data.  When a
source has no more blocks its slots stay empty and the others keep their
proportions.  Every document is placed exactly once.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.llm.rows import hash_bucket, running_total
from bureaucraft.sources import read_table

FRAME_SLOTS = 4096
SLOTS_PER_SOURCE = 16  # on average at least, so the frame grows with many sources
BLOCK_CHARS = 1 << 16
FLATTENING = 0.5


def whole_shares(weights: Sequence[float], slots: int = FRAME_SLOTS) -> list[int]:
    """Shares of a frame in proportion to the weights, one at least, by largest remainders."""
    if len(weights) > slots or any(w <= 0 for w in weights):
        raise ValueError("weights must be positive and no more than the frame has slots")
    free, total = slots - len(weights), sum(weights)
    exact = [free * w / total for w in weights]
    shares = [1 + int(x) for x in exact]
    for i in sorted(range(len(weights)), key=lambda i: int(exact[i]) - exact[i])[:slots - sum(shares)]:
        shares[i] += 1
    return shares


def frame_schedule(shares: Sequence[int]) -> list[tuple[int, int]]:
    """(source, block) of each slot of one frame, earliest deadline first among the released blocks."""
    slots = sum(shares)
    releases = sorted((j * slots // a, -(-(j + 1) * slots // a), i, j) for i, a in enumerate(shares) for j in range(a))
    ready: list[tuple[int, int, int]] = []
    order, at = [], 0
    for slot in range(slots):
        while at < slots and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        _, source, block = heapq.heappop(ready)
        order.append((source, block))
    return order


def _stream_table(docs: DataFrame, weights: Mapping[str, float] | None) -> list[tuple[str | None, bool, float]]:
    """(source, whether it stands for all unlisted sources, weight) of each stream.

    Without given weights every source gets its size to the power FLATTENING.
    """
    if weights is not None:
        return [(s, s is None, float(w)) for s, w in weights.items() if w > 0]
    sizes = docs.groupBy("__source").agg(F.sum("__size").alias("size"))
    return [(r["__source"], False, r["size"] ** FLATTENING) for r in sizes.orderBy(F.desc("size"), F.asc("__source")).collect()]


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source: str = "source",
                text: str = "text", block_chars: int = BLOCK_CHARS, slots: int = FRAME_SLOTS) -> DataFrame:
    """Adds stream, weight, block and slot to every row: reading rows by slot gives the mix.

    ``weights`` maps sources to target weights; its key None stands for all
    sources that it does not list, and these come last of all if it is missing.
    A null source is mixed as the empty one.  Null and empty texts count as one
    character.  Rows of a source are ordered by a hash of their content.  The
    frame has ``slots`` slots, or more if there are many sources.
    """
    sized = (docs.withColumn("__source", F.coalesce(F.col(source).cast("string"), F.lit("")))
             .withColumn("__size", F.char_length(F.coalesce(text, F.lit(""))).cast("bigint") + 1))
    streams = _stream_table(sized, weights)
    slots = max(slots, SLOTS_PER_SOURCE * len(streams))
    shares = whole_shares([w for *_, w in streams], slots) if streams else []
    spark = docs.sparkSession
    named = spark.createDataFrame([(s, i, shares[i]) for i, (s, other, _) in enumerate(streams) if not other],
                                  "__source string, __listed int, __own long")
    other = next((i for i, (_, is_other, _) in enumerate(streams) if is_other), len(streams))
    frame = spark.createDataFrame(
        [(i, j, slot, shares[i], shares[i] / slots, streams[i][0]) for slot, (i, j) in enumerate(frame_schedule(shares))],
        "__stream int, __turn long, __at long, __share long, weight double, stream string")

    # Both joined tables follow the number of sources, not of documents: one row per stream, and one per slot of the frame.
    rows = (sized.join(F.broadcast(named), "__source", "left")
            .withColumn("__stream", F.coalesce("__listed", F.lit(other)))
            .withColumn("__own", F.coalesce("__own", F.lit([*shares, 1][other])))
            .withColumn("__hash", F.xxhash64(F.lit(17), *[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", text)]))
            .withColumn("__bucket", hash_bucket(F.col("__hash"))))
    rows = running_total(rows, ["__stream"], "__bucket", ["__hash"], F.col("__size"), "__before")
    rows = (rows.withColumn("block", F.floor(F.col("__before") / block_chars))
            .withColumn("__turn", F.col("block") % F.col("__own"))
            .join(F.broadcast(frame), ["__stream", "__turn"], "left")
            .withColumn("slot", F.coalesce(F.floor(F.col("block") / F.col("__share")) * slots + F.col("__at"), F.lit((1 << 62)) + F.col("block"))))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], "stream", "weight", "block", "slot",
                       F.col("__before").alias("chars_before"))


def in_mix_order(docs: DataFrame, **options) -> DataFrame:
    """The rows with their own columns, sorted so that files read in order give the mix."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", "text")
    return mix_sources(packed, **options).orderBy("slot", "chars_before").select("row.*")


def build_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in a mix that flattens the sources' sizes."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "source", "text"])
    return mix_sources(docs).drop("text")
