"""Manifests, spelling variants and quality scores against brute-force versions, on small rows made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bureaucraft.llm import additive_quality, merkle_manifest, spelling_variants

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def climb(nodes, fanout):
    """The root over the nodes and, for each node, its siblings by level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf].append("".join(nodes[i] for i in run if i != own))
        nodes, below = [digest("".join(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def odd_docs(spark):
    """A large language, one with a single row, none and a blank one; null ids, repeated rows, a long text and clashing columns."""
    rows = [(i * 7919 % 601, f"s{i % 3}", "en", i, f"text é {i}", "t", "p") for i in range(600)]
    rows += [(5, None, "de", None, None, None, None), (7, "s", None, 1, "", "t", "p"), (None, "s", None, 2, "x" * 200_000, "t", "p"),
             (8, "s", "", 3, "1:a", "t", "p"), (9, "s", "fr", 1, "a", "t", "p"), (9, "s", "fr", 1, "a", "t", "p"), (9, "s", "fr", 1, "b", "t", "p")]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_by_hand(spark, odd_docs, fanout):
    changed = odd_docs.withColumn("now", F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    got = merkle_manifest.manifest(changed, received={"n_chars": "now"}, fanout=fanout).collect()
    groups = {}
    for row in odd_docs.collect():
        groups.setdefault(row.lang, []).append(((row.doc_id is not None, row.doc_id or 0), leaf_of(row), row.doc_id))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf for _, leaf, _ in sorted(groups[lang], key=lambda r: r[:2])], fanout) for lang in names}
    root, above = climb([trees[lang][0] for lang in names], fanout)
    expected = Counter()
    for lang, rest in zip(names, above):
        for (_, leaf, doc_id), proof in zip(sorted(groups[lang], key=lambda r: r[:2]), trees[lang][1]):
            expected[doc_id, leaf, trees[lang][0], root, digest("".join(proof + rest))] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected
    assert {r.verified for r in got if r.doc_id == 5 and r.subroot == trees["de"][0]} == {True}  # a null stays null
    assert all(r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 5 != 0 or r.subroot == trees["de"][0]) for r in got)


def test_manifest_of_one_row_and_of_none(spark, odd_docs):
    one = merkle_manifest.manifest(odd_docs.where("lang = 'de'")).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest("")
    assert merkle_manifest.manifest(odd_docs.where("false")).isEmpty()


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words", [3, 40, 10_000])
def test_spelling_variants_equal_brute_force(spark, part_words):
    rng = random.Random(part_words)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.randint(1, 40) for _ in range(500)}
    long = "xyz" * 5000
    counts |= {long: 9, long[:-1]: 3, long[:7000] + "q" + long[7000:]: 30}
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = {tuple(r) for r in spelling_variants.spelling_variants(words, part_words=part_words).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_vocabulary_counts_whole_texts(spark):
    rows = [("Straße straße STRAße x-straße1Ärger",), ("Ärger ärger " * 2,), (None,), ("",), ("longword " * 150_000 + "longword",)]
    got = dict(spelling_variants.vocabulary(spark.createDataFrame(rows, "text string")).collect())
    assert got == {"straße": 4, "Ärger": 3, "longword": 150_001}
    empty = spelling_variants.vocabulary(spark.createDataFrame([], "text string"))
    assert spelling_variants.spelling_variants(empty).isEmpty()


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling_variants, "TEXT_PART", 10)
    texts = ["Straße" * 9 + " Ärger, ärger", "", "a b c", "d" * 10, "-" * 25 + "STRAßE×x Ärger"]
    parts = list(spelling_variants._parts(texts))
    assert "".join(map("".join, parts)) == "".join(texts) and len(parts) > 4
    seen = Counter()
    for part in parts:
        seen.update({row["word"]: row["n"] for row in spelling_variants._word_counts(part, 1).to_pylist()})
    assert seen == {"straße" * 9: 1, "Ärger": 2, "ärger": 1, "a": 1, "b": 1, "c": 1, "d" * 10: 1, "straße×x": 1}


def test_only_crowded_places_of_words_are_kept(spark):
    words = spark.createDataFrame([(a + b + c, 1) for a in "abcdef" for b in "abcdef" for c in "abcdef"], "word string, n bigint")
    crowded = spelling_variants._crowded_places(words, part_words=30)
    assert sorted(crowded.groupBy("depth").count().collect()) == [(0, 216), (1, 216)]


@pytest.fixture(scope="module")
def rated(spark):
    """Plain texts, and poor ones with shouting, symbols or repeats, with labels for most."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 90))]
        if i % 4 == 0:
            words = [[w.upper() + "!" for w in words], [w + "###" for w in words], words[:3] * 20][i // 12 % 3]
        rows.append((i, " ".join(words), "x", 0.5))
        if i % 10:
            labels.append((i, int(i % 4 > 0)))
    rows += [(None, None, None, None), (1000, "", None, None), (1001, None, None, None), (1002, "z" * 3_000_000, None, None), rows[1]]
    return (spark.createDataFrame(rows, "doc_id long, text string, good string, score double"),
            spark.createDataFrame([*labels, (2000, None), (None, 1)], "doc_id long, quality int"))


def test_quality_of_held_out_texts(spark, rated):
    docs, labels = rated
    held_out = F.col("doc_id") % 3 == 1
    got = additive_quality.score_quality(docs, labels, held_out).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < 900]
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in unseen]) > 0.97
    scores = {r.doc_id: r.score for r in got}
    assert scores[1000] == scores[1001] == scores[None]
    # Labels of held-out rows are never learned, whatever they say.
    turned = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    again = {r.doc_id: r.score for r in additive_quality.score_quality(docs, turned, held_out).collect()}
    assert all(abs(again[i] - s) < 1e-9 for i, s in scores.items())


def test_quality_without_labels_or_rows(rated):
    docs, labels = rated
    assert {r.score for r in additive_quality.score_quality(docs, labels.where("false")).collect()} == {0.5}
    assert additive_quality.score_quality(docs.where("false"), labels).isEmpty()


def test_scores_are_sums_of_table_entries():
    rng = np.random.default_rng(4)
    x = rng.random((4000, 3))
    good = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither feature says anything alone
    edges = np.tile(np.arange(1, additive_quality.BINS) / additive_quality.BINS, (3, 1))
    base, single, pairs = additive_quality.fit_tables(additive_quality.to_bins(x, edges), good)
    model = additive_quality.AdditiveModel(edges, base, single, pairs)
    assert ((model.scores(x) > 0.5) == good).mean() > 0.97 and (0, 1) in pairs
    row = additive_quality.to_bins(x[:1], edges)[0]
    odds = base + sum(single[f, b] for f, b in enumerate(row)) + sum(t[row[a], row[b]] for (a, b), t in pairs.items())
    assert np.isclose(model.scores(x[:1])[0], 1 / (1 + np.exp(-odds)))
