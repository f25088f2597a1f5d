"""Quality scores from a generalised additive model with pairwise interactions.

The log odds of a good text are a sum of lookup tables: one per feature over the
feature's bins, and one per chosen pair of features.  Cyclic boosting learns them:
each step fits one shallow tree to the gradients of one feature and adds it to that
feature's table.  Scoring a text only adds the entries of its bins, and every entry
can be read and checked.

Several bags of labelled texts are fitted at once, each in a task of its own, and
their tables averaged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.llm.rows import stored
from bureaucraft.llm.words import word_hashes
from bureaucraft.sources import read_table

FEATURES = ("log_words", "word_length", "capitals", "digits", "symbols", "stops", "exclamations", "other_letters", "line_words",
            "repeated_lines", "distinct_words", "top_word", "repeated_fives", "byte_entropy")
BINS = 32
BAGS = 6
BAG_ROWS = 8000  # labelled texts that one bag learns from, at most
CYCLES = 60
PAIRS = 6
RATE = 0.2
LEAF_WEIGHT = 2.0  # curvature added to every leaf, so that small leaves stay near zero

_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>{}[]@\\^~_=+", "stops": b".,;:?",
            "exclamations": b"!"}


def text_features(text: str | None) -> list[float]:
    """The values of FEATURES for a whole text; shares are of its bytes, lines or words.  A null text is empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    shares = {name: counts[list(members)].sum() / size for name, members in _CLASSES.items()}
    words = word_hashes(text)
    n, some = len(words), max(len(words), 1)
    repeats = np.unique(words, return_counts=True)[1]
    fives = np.zeros(0, np.uint64)
    if n >= 5:
        fives = sum(words[i:n - 4 + i] * np.uint64(2 * i + 1) for i in range(5))
    lines = [line for line in data.split(b"\n") if line.strip()]
    known = counts[counts > 0] / size
    return [np.log1p(n), (size - counts[[9, 10, 11, 12, 13, 32]].sum()) / some, shares["capitals"], shares["digits"], shares["symbols"],
            shares["stops"], shares["exclamations"], counts[128:].sum() / size, n / max(len(lines), 1), 1 - len(set(lines)) / max(len(lines), 1),
            len(repeats) / some, repeats.max(initial=0) / some, 1 - len(np.unique(fives)) / max(len(fives), 1), -(known * np.log2(known)).sum()]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges, lookup tables of single features, and tables of feature pairs, in log odds."""

    edges: np.ndarray  # features x (BINS - 1)
    base: float
    single: np.ndarray  # features x BINS
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        bins = to_bins(features, self.edges)
        odds = self.base + self.single[np.arange(len(self.single)), bins].sum(axis=1)
        for (a, b), table in self.pairs.items():
            odds += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-odds))


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bin of each value: the number of its feature's edges below it, so a frequent value has a bin without larger ones."""
    return np.stack([np.searchsorted(e, column) for e, column in zip(edges, features.T)], axis=1)


def _leaf(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient / (curvature + LEAF_WEIGHT)


def _gain(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (curvature + LEAF_WEIGHT)


def single_tree(gradient: np.ndarray, curvature: np.ndarray, depth: int = 2) -> np.ndarray:
    """The values of a tree over the bins of one feature, cut where the gradients differ most."""
    g, h = np.cumsum(gradient), np.cumsum(curvature)
    if depth and len(g) > 1:
        gains = _gain(g[:-1], h[:-1]) + _gain(g[-1] - g[:-1], h[-1] - h[:-1])
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g[-1], h[-1]) + 1e-9:
            return np.concatenate([single_tree(gradient[part], curvature[part], depth - 1) for part in (slice(cut), slice(cut, None))])
    return np.full(len(g), _leaf(g[-1], h[-1]))


def pair_tree(gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, float]:
    """The values of a tree with one cut in each of two features, and what it gains."""
    g, h = (x.cumsum(0).cumsum(1) for x in (gradient, curvature))

    def quarters(x: np.ndarray) -> list[np.ndarray]:
        low, left, top, whole = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1], x[-1, -1]
        return [low, left - low, top - low, whole - left - top + low]

    parts = list(zip(quarters(g), quarters(h)))
    gains = sum(_gain(a, b) for a, b in parts)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    values = [_leaf(a[row, column], b[row, column]) for a, b in parts]
    table = np.empty(gradient.shape)
    table[:row + 1, :column + 1], table[:row + 1, column + 1:], table[row + 1:, :column + 1], table[row + 1:, column + 1:] = values
    return table, float(gains[row, column])


def fit_tables(bins: np.ndarray, good: np.ndarray) -> tuple[float, np.ndarray, dict[tuple[int, int], np.ndarray]]:
    """Base log odds and lookup tables from binned features and 0/1 labels, by cyclic boosting.

    Single features come first; the pairs that then explain most of what is left get
    tables of their own.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    base = float(np.log(share / (1 - share)))
    odds = np.full(len(good), base)
    single = np.zeros((bins.shape[1], BINS))

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(cells, good - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(CYCLES):
        for feature in range(bins.shape[1]):
            step = RATE * single_tree(*slopes(bins[:, feature], BINS))
            single[feature] += step
            odds += step[bins[:, feature]]

    cells = {(a, b): bins[:, a] * BINS + bins[:, b] for a, b in combinations(range(bins.shape[1]), 2)}

    def grown(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        return pair_tree(*(x.reshape(BINS, BINS) for x in slopes(cells[pair], BINS * BINS)))

    gains = {pair: grown(pair)[1] for pair in cells}
    pairs = {pair: np.zeros((BINS, BINS)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(CYCLES):
        for pair, table in pairs.items():
            step = RATE * grown(pair)[0]
            table += step
            odds += step.ravel()[cells[pair]]
    return base, single, pairs


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with ``features``, an array, in place of the text."""
    kept = [c for c in docs.columns if c != text]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t.as_py()) for t in batch.column(text)]
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(values, pa.list_(pa.float64()))], names=[*kept, "features"])

    schema = docs.select(*kept, F.array(F.lit(0.0)).alias("features")).schema
    return docs.select(*kept, text).mapInArrow(read, schema)


def fit_quality_model(labelled: DataFrame) -> AdditiveModel:
    """Fits the model to ``text`` and ``good`` (0 or 1) of rows with a ``bag`` number.

    Without any labelled row every text scores one half.
    """
    rows = stored(with_features(labelled.select("bag", F.col("good").cast("double").alias("good"), "text")), "quality_features")
    cuts = [(i + 1) / BINS for i in range(BINS - 1)]
    found = rows.agg(*[F.percentile_approx(F.col("features")[i], cuts, 10000).alias(name) for i, name in enumerate(FEATURES)]).first()
    if found[0] is None:
        return AdditiveModel(np.zeros((len(FEATURES), BINS - 1)), 0.0, np.zeros((len(FEATURES), BINS)), {})
    edges = np.array(found, float)

    def fit(bag: pd.DataFrame) -> pd.DataFrame:
        base, single, pairs = fit_tables(to_bins(np.stack(bag["features"]), edges), bag["good"].to_numpy())
        return pd.DataFrame({"tables": [json.dumps([base, single.tolist(), [[a, b, t.tolist()] for (a, b), t in pairs.items()]])]})

    bags = [json.loads(r["tables"]) for r in rows.groupBy("bag").applyInPandas(fit, "tables string").collect()]
    pairs: dict[tuple[int, int], np.ndarray] = {}
    for _, _, tables in bags:
        for a, b, table in tables:
            pairs[a, b] = pairs.get((a, b), 0) + np.array(table) / len(bags)
    return AdditiveModel(edges, float(np.mean([b[0] for b in bags])), np.mean([b[1] for b in bags], axis=0), pairs)


def labelled_bags(docs: DataFrame, labels: DataFrame, label: str, bags: int = BAGS, bag_rows: int = BAG_ROWS) -> DataFrame:
    """Texts of a bounded choice of labelled documents, in bags: ``bag``, ``good``, ``text``.

    Of the known labels, those with the smallest hashes are taken: BAGS times BAG_ROWS
    at most, whatever the size of the tables.
    """
    order = F.xxhash64("doc_id", F.lit("bag"))
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).alias("good"), order.alias("order")).orderBy("order").limit(bags * bag_rows))
    chosen = chosen.select("doc_id", "good", F.pmod("order", F.lit(bags)).cast("int").alias("bag"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("bag", "good", "text")


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, label: str = "quality") -> DataFrame:
    """A quality score from 0 to 1 for every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    ``held_out`` is a condition on ``doc_id``; labels of such rows are not learned.
    Only the text decides a score, so equal texts have equal scores; null texts count
    as empty.  A row without an id is never held out and never learned from.
    """
    held_out = F.coalesce(held_out if held_out is not None else F.lit(False), F.lit(False))
    texts = docs.select("doc_id", "text")
    model = fit_quality_model(labelled_bags(texts, labels.where(~held_out), label))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t.as_py()) for t in batch.column("text")]).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.scores(features))], names=["doc_id", "score"])

    scored = texts.mapInArrow(score, texts.select("doc_id", F.lit(0.0).alias("score")).schema)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def build_additive_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_quality(read_table(spark, base_dir, "documents", ["doc_id", "text"]), read_table(spark, base_dir, "labels", ["doc_id", "quality"]),
                         held_out)
