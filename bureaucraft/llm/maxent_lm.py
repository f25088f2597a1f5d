"""Language-model scores from a hashed maximum-entropy model.

A word's probability is factored: the probability of its class given the words
before it, times its share of the class.  The first factor is a softmax over
features of the context: the previous word, the one before that, and both
together.  Frequent words form classes of equal mass by frequency; the others are
dealt to classes by their hash.

Features are hashed to the rows of a weight table.  The table grows with the fourth
root of the training tokens: it takes 20 MB for half a GB of text and 400 MB
for 100 TB, so every task can hold it.  The weights are trained in one pass over
all training texts, dealt to ROUNDS parts.  For each part, tasks add up the gradient of
their texts, and one step follows from the sum.  Texts are then scored where they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.llm.rows import stored
from bureaucraft.llm.words import mix, word_hashes
from bureaucraft.sources import read_table

FREQUENT = 1 << 16  # words whose counts every task holds
COMMON_CLASSES, RARE_CLASSES = 12, 4
CLASSES = COMMON_CLASSES + RARE_CLASSES
STEP = 1 << 15  # tokens that are scored at once
SLOTS = 3072  # rows of the weight table for each fourth root of the training tokens
ROUNDS = 2
RATE = 0.33  # each token has three features, which share its error
DAMPING = 0.7  # tokens of a class that a feature needs for half a step
TEXT_PER_GRADIENT = 6  # each task sends a whole gradient, and reads this many times its size of text at least
TOKEN_BYTES = 6
END = np.uint64(0xE0D0F7E875A3C21B)  # closes every text, and counts as a token


def tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(text), END)


@dataclass
class Vocabulary:
    """Frequent words by hash, with counts and classes, and the size of each class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_size: np.ndarray

    def log_shares(self) -> np.ndarray:
        return np.log(self.class_size / self.class_size.sum()).astype(np.float32)

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, class) of each token; the count is -1 for words that are not frequent."""
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        known = self.words[at] == found
        rare = COMMON_CLASSES + (found & np.uint64(RARE_CLASSES - 1)).astype(np.intp)
        return np.where(known, self.counts[at], -1), np.where(known, self.classes[at], rare)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """From rows of ``word`` and ``n``; holds FREQUENT words at most."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    words = np.array([r["word"] for r in top] or [0], np.int64).view(np.uint64)
    sizes = np.array([r["n"] for r in top] or [0], np.int64)
    mass = np.cumsum(sizes) - sizes
    classes = (mass * COMMON_CLASSES // max(1, sizes.sum())).astype(np.intp)
    class_size = np.bincount(classes, weights=sizes + 1.0, minlength=CLASSES)
    # Ties at the last frequent count are cut by hash, as the order above does.
    last = top[-1] if len(top) == FREQUENT else None
    if last is not None:
        rest = counts.where((F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("word") > last["word"])))
        for r in rest.groupBy(F.col("word").bitwiseAND(RARE_CLASSES - 1).alias("k")).agg(F.sum(F.col("n") + 1).alias("size")).collect():
            class_size[COMMON_CLASSES + r["k"]] += r["size"]
    order = np.argsort(words)
    return Vocabulary(words[order], sizes[order], classes[order], class_size + 1)


def _features(texts: list[np.ndarray], slots: int) -> np.ndarray:
    """(3, tokens) table rows of the features of the concatenated texts; a text starts without context."""
    before = np.concatenate([np.concatenate((np.zeros(2, np.uint64), t[:-1])) for t in texts])
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    at = np.delete(np.arange(len(before)), starts)
    one, two = before[at], before[at - 1]
    hashed = np.stack([mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(one * np.uint64(3) + mix(two))])
    return ((hashed >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.intp)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list[tuple]]]:
    """Token arrays of about STEP tokens together, with the other columns of their rows."""
    texts, others, size = [], [], 0
    for batch in batches:
        keys = [c.to_pylist() for n, c in zip(batch.schema.names, batch.columns) if n != "text"]
        for text, *key in zip(batch.column("text"), *keys):
            texts.append(tokens(text.as_py()))
            others.append(tuple(key))
            size += len(texts[-1])
            if size >= STEP:
                yield texts, others
                texts, others, size = [], [], 0
    if texts:
        yield texts, others


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word of the texts occurs, in parts that fit a task."""
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

    for texts, _ in _groups(batches):
        waiting += texts
        size += sum(map(len, texts))
        if size >= 128 * STEP:
            yield counted()
            waiting, size = [], 0
    if waiting:
        yield counted()


def _class_probabilities(features: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """(tokens, classes) softmax of the summed weights of each token's features."""
    odds = weights.take(features[0], axis=0)
    odds += weights.take(features[1], axis=0)
    odds += weights.take(features[2], axis=0)
    odds += bias
    np.exp(odds, out=odds)
    odds /= (odds @ np.ones(CLASSES, np.float32))[:, None]
    return odds


def _packed(total: np.ndarray) -> bytes:
    """A gradient at half its size: each feature's tokens, and their mean error by class in half precision."""
    seen = total[:, CLASSES:]
    return seen.tobytes() + (total[:, :CLASSES] / np.maximum(seen, 1)).astype(np.float16).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    slots = len(packed) // (4 + 2 * CLASSES)
    seen = np.frombuffer(packed, np.float32, slots)[:, None]
    return np.hstack((np.frombuffer(packed, np.float16, offset=4 * slots).reshape(slots, CLASSES) * seen, seen))


def _merged(a: bytes, b: bytes) -> bytes:
    return _packed(_unpacked(a) + _unpacked(b)) if a and b else a or b


def _gradient(batches: Iterator[pa.RecordBatch], weights: np.ndarray, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """One row with the gradient of the texts' log probability, and each feature's tokens as a last column."""
    total = np.zeros((len(weights), CLASSES + 1), np.float32)
    bias = vocabulary.log_shares()
    for texts, _ in _groups(batches):
        features, (_, classes) = _features(texts, len(weights)), vocabulary.look_up(np.concatenate(texts))
        for at in range(0, len(classes), STEP):
            truth, part = classes[at:at + STEP], features[:, at:at + STEP]
            error = np.ones((len(truth), CLASSES + 1), np.float32)
            error[:, :CLASSES] = -_class_probabilities(part, weights, bias)
            error[np.arange(len(truth)), truth] += 1
            order = np.argsort(part, axis=None)
            slots = part.ravel()[order]
            first = np.flatnonzero(np.diff(slots, prepend=-1))
            total[slots[first]] += np.add.reduceat(error.take(order % len(truth), axis=0), first, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([_packed(total)], pa.binary())], names=["gradient"])


def train_weights(training: DataFrame, vocabulary: Vocabulary, tokens_seen: int) -> np.ndarray:
    """(slots, classes) weights from rows of ``part`` (0 to ROUNDS - 1) and ``text``: one gradient step per part.

    Steps are scaled by how often a feature has been seen with a class by chance, so rare features learn as fast as frequent ones.
    """
    weights = np.zeros((int(SLOTS * max(1, tokens_seen) ** 0.25), CLASSES), np.float32)
    seen = np.zeros((len(weights), 1))
    tasks = 1 + TOKEN_BYTES * tokens_seen // (TEXT_PER_GRADIENT * weights.nbytes)
    depth = max(2, math.ceil(math.log(tasks, 8)))  # so that about eight sums meet at the end
    for part in range(ROUNDS):
        gradients = (training.where(F.col("part") == part).select("text").coalesce(tasks)
                     .mapInArrow(partial(_gradient, weights=weights, vocabulary=vocabulary), "gradient binary"))
        merged = gradients.rdd.treeAggregate(b"", lambda total, row: _merged(total, row["gradient"]), _merged, depth)
        if not merged:
            continue
        total = _unpacked(merged)
        seen += total[:, CLASSES:]
        weights += (RATE * total[:, :CLASSES] / (seen * np.exp(vocabulary.log_shares()) + DAMPING)).astype(np.float32)
    return weights


SCORE_SCHEMA = "doc_id bigint, held_out boolean, row bigint, word bigint, n bigint, n_tokens bigint, n_known bigint, counted double, context double"


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """One row per text with what the frequent words add, and one per other word of it, to be joined with its count."""
    names = [c.split()[0] for c in SCORE_SCHEMA.split(", ")]
    log_size, bias = np.log10(vocabulary.class_size), vocabulary.log_shares()
    for texts, keys in _groups(batches):
        found = np.concatenate(texts)
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        rows = np.array([k[0] for k in keys], np.int64)
        features, (counts, classes) = _features(texts, len(weights)), vocabulary.look_up(found)
        context = np.empty(len(found))
        for at in range(0, len(found), STEP):
            truth = classes[at:at + STEP]
            odds = _class_probabilities(features[:, at:at + STEP], weights, bias)
            context[at:at + STEP] = np.log10(odds[np.arange(len(truth)), truth] + 1e-30)
        context -= log_size[classes]
        known = counts > 0
        whole = [pa.array([k[1] for k in keys], pa.int64()), pa.array([k[2] for k in keys], pa.bool_()), rows, mix(rows.view(np.uint64)).view(np.int64), np.zeros_like(rows), lengths, np.add.reduceat(known.astype(np.int64), starts),
                 np.add.reduceat(np.log10(np.maximum(counts, 0) + 1.0), starts), np.add.reduceat(context, starts)]
        rare = np.flatnonzero(counts < 0)
        owner = np.repeat(np.arange(len(texts)), lengths)[rare]
        order = np.lexsort((found[rare], owner))
        owner, word = owner[order], found[rare][order]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (word[1:] != word[:-1]))[:len(word)])
        n = np.diff(np.append(first, len(word)))
        none = np.zeros(len(first), np.int64)
        single = [pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.bool_()), rows[owner[first]], word[first].view(np.int64), n, none, none, none.astype(float), none.astype(float)]
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(a), pa.array(b)]) for a, b in zip(whole, single)], names=names)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores every text of ``doc_id, text, held_out``; learns from rows that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigram
    with add-one smoothing) and score (the model), both log10 probabilities of the
    whole text.  A null text is its end token alone.  Each row is scored, repeated
    ones too.
    """
    training = docs.where(~F.col("held_out")).select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).alias("part"))
    counts = stored(training.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    vocabulary = build_vocabulary(counts)
    weights = train_weights(training, vocabulary, size["tokens"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    parts = numbered.mapInArrow(partial(_score, weights=weights, vocabulary=vocabulary), SCORE_SCHEMA)
    seen = F.coalesce(F.col("seen"), F.lit(0))
    joined = parts.join(counts.select("word", F.col("n").alias("seen")), "word", "left")
    log_count = F.col("n") * F.log10(seen + 1)
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(seen > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("counted") + log_count).alias("counted"), F.sum("context").alias("context"))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(size["tokens"]).cast("bigint").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * F.log10(F.lit(float(size["tokens"] + size["words"] + 1)))).alias("base_score"),
        (F.col("counted") + F.col("context")).alias("score"))


def build_document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(docs.withColumn("held_out", held_out))
