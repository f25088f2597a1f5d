"""Near-duplicate documents by HyperMinHash.

Texts are compared as sets of five-word shingles.  Each set is compressed to 256
registers, one per hash bucket, that store the leading-zero count and ten
mantissa bits of the bucket's smallest hash.  Bands of five registers bring
similar sets together; the share of equal registers, corrected for accidental
equality, drops unlikely pairs; and the full sets decide every link.

Copies are merged first, so a group of equal sets costs one member.  In each
band's bucket, members are compared with the most central one; then members of
buckets that still span several components are compared across components.  No
group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaucraft.llm.rows import stored
from bureaucraft.llm.words import mix, word_hashes
from bureaucraft.sources import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent of the union
REGISTERS, BAND = 256, 5
BANDS = REGISTERS // BAND
MANTISSA_BITS = 10
# Two registers of different minima agree if zeros (chance 1/3) and mantissa agree.
ACCIDENTAL = 1 / (3 << MANTISSA_BITS)
# Estimates have a standard deviation of 0.043 for short texts, less for long ones: links at 0.75 lie 3.5 above this.
MIN_ESTIMATE = 0.6
PARITIES = 1024  # bits that tell whether an even or odd number of a set's shingles falls on them
COUNTERS = 1 << 17  # of shingles, when rare ones are told from frequent ones
HUBS = 3  # central members that each member is compared with before the rest is settled across components

_WEIGHTS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _borrowing_order() -> np.ndarray:
    """For each register, the order in which buckets are tried until one has a hash; its own comes first."""
    rng = np.random.default_rng(7)
    order = np.array([rng.permutation(REGISTERS) for _ in range(REGISTERS)])
    for i, row in enumerate(order):
        row[np.flatnonzero(row == i)[0]], row[0] = row[0], i
    return order


_ORDER = _borrowing_order()


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    if 0 < len(words) < SHINGLE_WORDS:
        return mix((words * _WEIGHTS[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    spans = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(max(spans, 0), np.uint64)
    for i in range(SHINGLE_WORDS if spans > 0 else 0):
        total += words[i:i + spans] * _WEIGHTS[i]
    return np.unique(mix(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty sorted set; empty buckets borrow another's register."""
    buckets = (shingles >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    fraction, exponent = np.frexp((shingles[first] & np.uint64((1 << 56) - 1)).astype(np.float64))
    mantissa = np.maximum((fraction - 0.5) * (2 << MANTISSA_BITS), 0).astype(np.uint16)
    own = np.zeros(REGISTERS, np.uint16)
    own[buckets[first]] = ((56 - exponent) << MANTISSA_BITS).astype(np.uint16) + mantissa
    if len(first) == REGISTERS:
        return own
    filled = np.zeros(REGISTERS, bool)
    filled[buckets[first]] = True
    return own[_ORDER[np.arange(REGISTERS), filled[_ORDER].argmax(axis=1)]]


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of rows of registers, without the accidental matches."""
    return ((a == b).mean(axis=-1) - ACCIDENTAL) / (1 - ACCIDENTAL)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, packed = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            both = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles))], np.uint64)
            prints.append(both.tobytes() if len(shingles) else None)
            packed.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(packed, pa.binary())],
            names=["node", "n_shingles", "set_print", "registers"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose full sets are similar enough."""
    last: tuple[str, np.ndarray] = ("", shingle_set(""))
    for batch in batches:
        keep = []
        for text_a, text_b in zip(batch.column("text_a"), batch.column("text_b")):
            text_a = text_a.as_py()
            if text_a != last[0]:
                last = (text_a, shingle_set(text_a))
            other = shingle_set(text_b.as_py())
            common = len(np.intersect1d(last[1], other, assume_unique=True))
            keep.append(100 * common >= MIN_SIMILARITY * (len(last[1]) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose registers promise enough similarity."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            yield batch.select(["a", "b"]).filter(pa.array(estimated_similarity(a, b) >= MIN_ESTIMATE))


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among the candidate pairs (a, b): estimated from registers, then decided on the full sets."""
    def side(df: DataFrame, name: str, value: str) -> DataFrame:
        return df.select(F.col("node").alias(name), F.col(value).alias(f"{value}_{name}"))

    likely = (pairs.join(side(sketches, "b", "registers"), "b").join(side(sketches, "a", "registers"), "a")
              .mapInArrow(_likely, "a bigint, b bigint"))
    return (likely.join(side(texts, "b", "text"), "b").join(side(texts, "a", "text"), "a")
            .mapInArrow(_linked, "a bigint, b bigint"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    Labels spread to neighbours and jump to their label's label, so long chains
    take few passes.  Each pass is stored in the shared checkpoint folder.
    """
    both = stored(links.union(links.select("b", "a")).toDF("a", "b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        step = stored(spread.join(jump, "label").select("node", "old", F.least("label", "root").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where("component < old").isEmpty():
            return labels


def _node() -> Column:
    """A row's doc_id; without one a hash of its text, from 2^62 on so that it neither meets nor precedes usual ids."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents of 0.75 or more shingle similarity; takes ``doc_id`` and ``text``.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach) and kept (whether it is that document).  Texts that
    are null or have no words are linked with nothing.  Rows that share a doc_id
    count as one document; a row without one goes by a hash of its text.
    """
    named = docs.select("doc_id", "text", _node().alias("node"))
    rows = stored(named.select("node", "text").mapInArrow(
        _sketch, "node bigint, n_shingles bigint, set_print binary, registers binary"), "sketches")
    merged = rows.where("set_print IS NOT NULL").groupBy("set_print").agg(
        F.min("node").alias("node"), F.first("registers").alias("registers"))
    sketches = stored(merged, "sketches")

    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("registers"), i * (2 * BAND) + 1, F.lit(2 * BAND)))))
    banded = sketches.select("node", band.alias("band", "bucket")).select("bucket", "node")
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(shared, "bucket"), "buckets")

    texts = stored(named.select("node", "text").join(members.select("node").distinct(), "node", "left_semi"), "texts")
    star = _pairs_with_hubs(members)
    links = stored(_confirmed(star, sketches, texts), "links")
    labels = connected_components(links)
    across = stored(_confirmed(_pairs_across(members, labels, texts), sketches, texts), "links")
    if not across.isEmpty():
        labels = connected_components(links.union(across))

    classes = sketches.select("set_print", F.col("node").alias("class")).join(
        labels.select(F.col("node").alias("class"), "component"), "class", "left")
    result = rows.select("node", "n_shingles", "set_print").join(classes, "set_print", "left")
    component = F.coalesce("component", "class", "node")
    return result.select(F.col("node").alias("doc_id"), "n_shingles", component.alias("component_id"),
                         (F.col("node") == component).alias("kept"))


def _pairs_with_hubs(members: DataFrame) -> DataFrame:
    """For each member the HUBS central members that it shares most buckets with.

    A bucket's hub is the member whose own buckets hold the most rows.  Copies that
    were edited one by one resemble their original more than each other, and the
    original is the hub of most of their buckets.
    """
    central = members.groupBy("node").agg(F.sum("n").alias("reach"))
    hubs = (members.join(central, "node").groupBy("bucket")
            .agg(F.max(F.struct("reach", (-F.col("node")).alias("minus"))).alias("hub")).select("bucket", (-F.col("hub.minus")).alias("a")))
    pairs = members.join(hubs, "bucket").where("node != a").groupBy("a", F.col("node").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    nearest = Window.partitionBy("b").orderBy(F.desc("shared"), "a")
    return pairs.withColumn("__rank", F.row_number().over(nearest)).where(F.col("__rank") <= HUBS).select("a", "b")


def _between_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (key, node) of keys that several components share, with component and main, the key's largest component."""
    labelled = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = labelled.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("key").agg(F.max_by("component", "n").alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return labelled.join(mixed.select("key", "main"), "key")


def _pairs_across(members: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of members in different components that may still be linked.

    Texts around a common passage share buckets in large numbers without being
    alike.  But two sets of the wanted similarity always share one of their rarest
    shingles: among each set's quarter that comes first in an order from rare to
    frequent, one is common, and enough shingles must follow the first such one in
    both.  Pairs are formed on these.  Each shingle that only one of two sets has
    flips one parity bit, so sets with more differing bits than a link may have
    differing shingles are never linked, and are not paired.  One side leaves out the
    shingle's largest component, so a large group of copies is met only by the few
    members that are not yet part of it.
    """
    unsettled = _between_components(members.select(F.col("bucket").alias("key"), "node"), labels).select("node").distinct()
    unsettled = stored(texts.join(unsettled, "node", "left_semi"), "texts")
    counts = unsettled.select("text").mapInArrow(_count_shingles, "counts binary").rdd.treeAggregate(
        np.zeros(COUNTERS, np.int64), lambda total, r: total + np.frombuffer(r["counts"], np.int64), np.add)
    rare = stored(unsettled.mapInArrow(partial(_rare_shingles, counts=counts), "key bigint, node bigint, room bigint, size bigint"), "rare_shingles")
    open_rows = stored(_between_components(rare, labels), "rare_shingles")
    bits = unsettled.join(open_rows.select("node").distinct(), "node", "left_semi").mapInArrow(_parity_bits, "node bigint, bits array<bigint>")
    open_rows = open_rows.join(bits, "node")
    a = open_rows.where("component != main").select("key", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "bits", "room", "size")])
    differing = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_a")[i])) for i in range(PARITIES // 64)), F.lit(0))
    common = F.least("room", "room_a")  # at most, if this is the first shingle that they share
    pairs = a.join(open_rows, (a.key == open_rows.key) & (F.col("component") != F.col("component_a"))
                   & (100 * common >= MIN_SIMILARITY * (F.col("size") + F.col("size_a") - common))
                   & ((100 + MIN_SIMILARITY) * differing <= (100 - MIN_SIMILARITY) * (F.col("size") + F.col("size_a"))))
    return pairs.select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b")).distinct()


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.intp)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            np.add.at(counts, _counter(shingle_set(text.as_py())), 1)
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], names=["counts"])


def _rare_shingles(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each set's first shingles by (count, hash), as many as it can lack in a similar set and one more.

    Shingles share counters, which may only change the order, and it is the same for all sets.
    """
    for batch in batches:
        nodes, keys, rooms, sizes = [], [], [], []
        for node, text in zip(batch.column("node").to_pylist(), batch.column("text")):
            shingles = shingle_set(text.as_py())
            seen = counts[_counter(shingles)]
            first = np.lexsort((shingles, seen))[:len(shingles) - (MIN_SIMILARITY * len(shingles) + 99) // 100 + 1]
            places = np.flatnonzero(seen[first] > 1)  # no other set has the rest
            keys.append(shingles[first[places]].view(np.int64))
            rooms.append(len(shingles) - places)
            sizes.append(np.full(len(places), len(shingles)))
            nodes.append(np.full(len(places), node, np.int64))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (keys, nodes, rooms, sizes)],
                                             names=["key", "node", "room", "size"])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """PARITIES bits in 64-bit words; two sets differ in no more bits than shingles."""
    places = (shingles & np.uint64(PARITIES - 1)).astype(np.intp)
    return np.packbits(np.bincount(places, minlength=PARITIES) % 2 == 1).view(np.int64)


def _parity_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [parity_bits(shingle_set(text.as_py())) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(bits, pa.list_(pa.int64()))], names=["node", "bits"])


def _own_nodes(docs: DataFrame) -> DataFrame:
    """Adds ``__node``, a number of its own for each different pair of id and text: the id itself for the first text under it."""
    text_hash = F.xxhash64("text")
    shared = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("__id")).agg(
        F.min(text_hash).alias("__first"), F.max(text_hash).alias("__last")).where("__first < __last").drop("__last")
    # Stored, so that its size is known: ids with several texts are few as a rule, and then no text is shuffled for them.
    named = docs.join(stored(shared, "shared_ids"), F.col("doc_id") == F.col("__id"), "left")
    other = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    return named.withColumn("__node", F.when(F.col("__first") < text_hash, other).otherwise(_node())).drop("__id", "__first")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: one of each group stays, with all its columns.

    Different texts under one doc_id are different documents here, so none is lost with the other.
    """
    named = _own_nodes(docs)
    dropped = near_duplicates(named.select(F.col("__node").alias("doc_id"), "text")).where("NOT kept").select(F.col("doc_id").alias("__node")).distinct()
    once = Window.partitionBy("__node").orderBy(F.xxhash64("text"))
    return (named.join(dropped, "__node", "left_anti").withColumn("__copy", F.row_number().over(once))
            .where("__copy = 1").select(*[F.col(f"`{c}`") for c in docs.columns]))


def build_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
