"""Text operators against brute-force versions and exact round trips, on small rows made up for the tests."""

import hashlib
import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from bureaucraft.llm import (
    chat_examples, decontamination, language_id, maxent_lm, near_duplicates, quality_votes, secret_scan, shard_tree, source_mix, url_rules,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, equal texts, a null id, null and blank texts, a repeated row and an extra column."""
    rng = random.Random(3)
    rows, words = [], [f"w{i}" for i in range(400)]
    for group in range(6):
        base = [rng.choice(words) for _ in range(60 + 10 * group)]
        for copy in range(5):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(len(text))] = "Edited"
            rows.append((10 * group + copy, " ".join(text), "en", f"s{group % 2}", 1, "x"))
    rows += [(100, None, None, None, None, None), (101, " \n\t", "en", "s0", 3, None), (102, "one two", "en", "s0", 7, None),
             (103, "One\ttwo", "en", "s1", 7, None), (None, rows[0][1], None, None, 1, "x"), rows[3]]
    return spark.createDataFrame(rows, DOCS).cache()


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    texts = {r.doc_id: _shingles(r.text) for r in docs.where("doc_id IS NOT NULL").collect()}
    parent = {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in texts:
        for b in texts:
            if a < b and texts[a] and 100 * len(texts[a] & texts[b]) >= 75 * len(texts[a] | texts[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id in texts:
            assert (r.n_shingles, r.kept) == (len(texts[r.doc_id]), r.component_id == r.doc_id)
            assert r.component_id == root(r.doc_id)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 3").count() <= 1


def test_empty_table(docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert quality_votes.judge_quality(docs.limit(0)).count() == 0
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert shard_tree.shard_documents(docs.limit(0)).count() == 0


def test_rows_without_id_and_text_leave_others_alone(spark):
    rows = spark.createDataFrame([(42, "one two three"), (None, None), (10, None)], "doc_id long, text string")
    assert near_duplicates.drop_near_duplicates(rows).count() == 3


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)], "a long, b long")
    assert {r.component for r in near_duplicates.connected_components(links).collect()} == {0}


def test_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    common, a, b = (np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2)) for n in (1500, 250, 250))
    registers = [near_duplicates.registers(np.unique(np.concatenate((common, own)))) for own in (a, b)]
    assert abs(near_duplicates.estimated_similarity(*registers) - 0.75) < 0.12


def test_short_linked_texts_are_paired_across_components(spark):
    # Sets of 3 and 4 shingles with 3 in common; texts of a group share no words with other groups.
    rows = [(2 * g + more, " ".join(f"g{g}w{i}" for i in range(7 + more))) for g in range(400) for more in (0, 1)]
    texts = spark.createDataFrame(rows, "node long, text string")
    members = texts.select(F.expr("node div 2").alias("bucket"), "node")
    labels = spark.createDataFrame([], "node long, component long")
    pairs = near_duplicates._pairs_across(members, labels, texts).collect()
    assert {(r.a, r.b) for r in pairs} == {(2 * g, 2 * g + 1) for g in range(400)}


def test_quality_statistics_and_verdicts(spark):
    run = "a b c d e f g h"
    rows = [(1, f"{run} x {run}\n#| \n#| "), (2, None), (3, " ".join(f"word{i}" for i in range(30)))]
    got = {r.doc_id: r for r in quality_votes.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].n_symbols, got[1].n_dup_lines) == (19, 16, 4, 1)
    assert got[2].n_words == 0 and got[2].base_failed and not got[2].kept
    assert got[3].word_chars == 20 * 6 + 10 * 5 and got[3].kept


def test_votes_outweigh_silence():
    good = quality_votes.good_probabilities({"000+": 900, "-00+": 60, "0--+": 40})
    assert good["000+"] > 0.5 > good["-00+"] > good["0--+"]


def test_benchmark_items_are_found_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew tea"
    edited = item.replace("jumps", "jumqs").replace("lazy", "lzy")
    rows = [(1, f"Before {item.upper()}   after"), (2, f"x {edited} y"), (3, "nothing to see"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert got == {(1, 7, 0), (2, 7, 2)}
    assert {r.doc_id for r in decontamination.drop_leaked_documents(docs, benchmark).collect()} == {3, 4}


def test_schedule_stays_within_one_block():
    shares = source_mix.whole_shares([0.5, 0.3, 0.15, 0.05], 100)
    seen = [0] * len(shares)
    for slot, (source, block) in enumerate(source_mix.frame_schedule(shares), 1):
        assert block == seen[source]
        seen[source] += 1
        assert all(abs(seen[i] - share * slot / 100) < 1 for i, share in enumerate(shares))


def test_mix_and_shards_place_every_row_once(docs):
    mixed = source_mix.mix_sources(docs, block_chars=200)
    assert mixed.count() == docs.count() and mixed.where("slot IS NULL").count() == 0
    assert source_mix.in_mix_order(docs).schema == docs.schema
    placed = shard_tree.shard_documents(docs).collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 8) for r in placed)
    assert shard_tree.place_in_shards(docs).count() == docs.count()


def test_each_of_many_sources_has_its_own_weight(spark):
    rows = [(i, f"s{i}", "abc" if i < 256 else "") for i in range(1256)]  # sizes 4 and 1, so weights 2 and 1
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len({r.stream for r in mixed}) == len({r.slot for r in mixed}) == 1256
    assert sum(r.weight for r in mixed if r.doc_id >= 256) == pytest.approx(1000 / 1512, abs=0.03)


def test_chat_examples_read_back(spark):
    # Made-up turns that hold control strings and escapes.
    turns = [(1, 0, "user", "a\\b<|end|>"), (1, 1, "assistant", "[INST]\\"), (1, 2, "user", None), (2, 0, "user", "only"),
             (1, 3, "assistant", "é</s>"), (1, 4, None, "tail")]
    examples = chat_examples.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = sorted((r.conv_id, r.example, r.text, r.loss_start, r.loss_end) for r in examples.collect())
    assert [(c, e) for c, e, *_ in rows] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert [chat_examples.unescaped(t[a:b]) for _, _, t, a, b in rows] == ["[INST]\\", "é</s>", "", ""]
    whole = [(r or "", t or "") for c, _, r, t in sorted(turns, key=lambda x: x[:2]) if c == 1]
    assert chat_examples.parsed(rows[2][2]) == whole
    digest = {r.conv_id: r for r in chat_examples.conversation_digests(examples).collect()}[1]
    assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in whole).encode()).hexdigest()
    assert digest.loss_sha256 == hashlib.sha256("[INST]\\é</s>".encode()).hexdigest() and digest.loss_chars == 12


def test_secret_patterns_and_network():
    # Made-up credentials.
    text = 'é Token = "abcdefgh1" AKIAABCDEFGHIJKL1 pwd token: short ' + "0a" * 16
    assert [(k, text[a:b]) for a, b, k in secret_scan.pattern_spans(text)] == [
        ("assign", 'Token = "abcdefgh1'), ("access", "AKIAABCDEFGHIJKL1"), ("hex", "0a" * 16)]
    rng = random.Random(5)
    made = ["".join(rng.choice("0123456789abcdef") for _ in range(32)) for _ in range(300)]
    plain = [f"chapter.{rng.randrange(10**6)}.page" for _ in range(300)]
    windows = [secret_scan._codes(x, 0, len(x)) for x in made + plain]
    labels = [True] * 300 + [False] * 300
    network = secret_scan.fit_network(windows, labels, passes=5)
    hits = network.probabilities(windows) >= network.threshold
    assert (hits == labels).mean() > 0.9
    assert secret_scan.fit_network(windows[:300], labels[:300]).threshold > 1  # one kind only: never reports


def test_unusual_secrets_are_found_too(spark):
    # Made-up credentials; a fifth of the secrets look like ordinary tokens.
    assert secret_scan.candidate_spans("hunter2x Correcthorse short") == [(0, 8), (9, 21)]
    rng = random.Random(6)
    made = ["".join(rng.choice("0123456789abcdef") for _ in range(32)) for _ in range(240)]
    plain = [f"chapter.{rng.randrange(10**6)}.page" for _ in range(1260)]
    windows = [secret_scan._codes(x, 0, len(x)) for x in made + plain]
    network = secret_scan.fit_network(windows, [True] * 300 + [False] * 1200, passes=5)
    assert (network.probabilities(windows[:300]) >= network.threshold).mean() > 0.9
    docs = spark.createDataFrame([("token=abcdefgh1 and ordinary words follow",), (None,)], "text string")
    assert sorted(secret for _, secret in secret_scan.labelled_findings(docs)) == [False, True]


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "https://example.com/en/1?x", "https://a.org", "x", None, "http://b.net/es/#t", "http://xcom/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, quality long")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels).collect()}
    assert got == {0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("example.com", "/en/1", "example.com/en/", "block"),
                   2: ("a.org", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("b.net", "/es/", "net/es/", "block"), 6: ("xcom", "/en/", None, "allow")}


def test_mined_url_rules_block(spark):
    urls = [(i, f"http://{'bad-pills' if i % 3 == 0 else 'news'}.org/{'x' if i % 2 else 'y'}") for i in range(90)]
    labels = spark.createDataFrame([(i, 0 if i % 3 == 0 else 1) for i in range(60)], "page_id long, quality long")
    got = url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), labels).collect()
    assert all((r.verdict == "block") == (r.page_id % 3 == 0) for r in got)


def test_a_poor_host_is_blocked_in_a_large_table(spark):
    urls = [(i, f"http://{'bad-pills' if i < 40 else 'news'}.org/x") for i in range(10000)]
    labels = spark.createDataFrame([(i, 0 if i < 40 else 1) for i in range(10000)], "page_id long, quality long")
    got = url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), labels).where("verdict = 'block'").collect()
    assert {r.page_id for r in got} == set(range(40))


def test_scores_against_counts(spark):
    rows = [(i, "the cat sat on the mat" if i % 2 else "A dog ran", i % 5 == 0) for i in range(40)] + [(90, None, True), (91, "unseen", True)]
    got = maxent_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    train = [w for _, text, held in rows if not held for w in [*text.lower().split(), None]]
    size, words = len(train), len(set(train))
    for r in got:
        text = next(t for i, t, _ in rows if i == r.doc_id)
        said = [*(text or "").lower().split(), None]
        expected = sum(np.log10((train.count(w) + 1) / (size + words + 1)) for w in said)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(said), sum(w in train for w in said), size)
        assert r.base_score == pytest.approx(expected) and r.score < 0


def test_context_improves_held_out_scores(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        at = rng.randrange(40)
        rows.append((i, " ".join(f"w{(at + k) % 40}" for k in range(300)), i % 7 == 0))  # each word tells the next
    scores = maxent_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.8 * base


def test_each_of_many_contexts_keeps_its_evidence(spark):
    rng = random.Random(4)
    order = rng.sample(range(30000), 30000)
    starts = [rng.randrange(30000) for _ in range(900)]
    rows = [(i, " ".join(f"w{order[(at + k) % 30000]}" for k in range(300)), i % 7 == 0) for i, at in enumerate(starts)]
    scores = maxent_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.8 * base


def test_languages_follow_text_then_markup(spark):
    texts = spark.createDataFrame([("the cat and the dog with that", "en")] * 20 + [("der Hund und die Katze nicht mit", "de")] * 20
                                  + [("unknown", None)], "text string, lang string")
    model = language_id.fit_text_model(texts)
    pages = [(i, f"http://a{i % 3}.com/", f"<html lang='en'><p>{'the cat and that dog with the hat ' * 9}</p></html>") for i in range(20)]
    pages += [(50, "http://b.de/", f"<html lang='en'><b>{'die Katze und der Hund ' * 9}</b>"), (51, None, None), (52, "http://a1.com/", "<html lang=en>")]
    got = {r.page_id: r for r in language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert got[0].lang == "en" and got[50].lang == "de" and got[52].lang == "en" and len(got) == len(pages)
    assert language_id.page_text("<script>a</script>x&amp;<!-- b -->y") .split() == ["x&", "y"]


def test_a_rare_language_is_recognised(spark):
    texts = spark.createDataFrame([("the cat and the dog with that " * 20, "en")] * 200 + [("der Hund und die Katze nicht mit", "de")] * 20, "text string, lang string")
    page = lambda lang, text: f"<html lang='{lang}'><p>{text * 9}</p></html>"
    pages = [(i, f"http://a{i}.com/", page("en", "the cat and that dog with the hat ")) for i in range(20)] + [(50, "http://b.de/", page("de", "die Katze und der Hund "))]
    got = language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), language_id.fit_text_model(texts)).collect()
    assert {r.page_id: r.lang for r in got} == {i: "de" if i == 50 else "en" for i, *_ in pages}


def test_languages_without_labelled_text(spark):
    texts = spark.createDataFrame([("the cat and the dog", ""), ("", "en"), (None, "de"), ("some text", None)], "text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.com", "<p>text</p>"), (2, None, None)], "page_id long, url string, html string")
    for labelled in (texts, texts.limit(0)):
        got = language_id.identify_languages(pages, language_id.fit_text_model(labelled)).collect()
        assert [r.lang for r in got] == ["und", "und"]
    assert language_id.identify_languages(pages.limit(0), language_id.fit_text_model(texts)).count() == 0


def test_running_total_is_gapless_in_a_hot_group(spark):
    from bureaucraft.llm.rows import hash_bucket, running_total
    rows = spark.range(500).withColumn("g", (F.col("id") % 10 == 0).cast("int")).withColumn("h", F.xxhash64("id"))
    got = running_total(rows.withColumn("b", hash_bucket(F.col("h"))), ["g"], "b", ["h"]).orderBy("g", "h").collect()
    assert [r.total_before for r in got] == [*range(450), *range(50)]


def test_network_reads_windows_of_any_length_in_pieces():
    rng = np.random.default_rng(3)
    network = secret_scan.SecretNetwork(rng.normal(size=(secret_scan.WIDTH, 2 * secret_scan.CODES, secret_scan.FILTERS)),
                                        rng.normal(size=secret_scan.FILTERS), 0.5)
    windows = [rng.integers(1, 256, n).astype(np.uint8) for n in (9, 3 * secret_scan.PIECE, 60, secret_scan.PIECE - 4, 1, 2000)]
    for window, logit in zip(windows, network.logits(windows)):
        padded = np.concatenate([window, np.zeros(secret_scan.WIDTH - 1, np.uint8)])
        responses = sum(network.kernel[k][padded[k:k + len(window)]] for k in range(secret_scan.WIDTH))
        assert abs(np.maximum(responses.max(axis=0), 0) @ network.weights + network.bias - logit) < 1e-3


def test_texts_searched_together_keep_their_own_candidates():
    # Made-up credentials, with a name at the end of one text and a value at the start of the next.
    texts = ["token", "=abcdefgh1 then PassWord: hunter22x é", None, "", "longword", "longword", "\0\0AKIAABCDEFGHIJKL1\ud800", "x" * 300 + " " + "0a" * 16 + "g", "api_key='a1b2c3d4e5'"]
    candidate = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{8,}")
    expected = []
    for i, text in enumerate(texts):
        spans = secret_scan.pattern_spans(text or "")
        for start, end in (m.span() for m in candidate.finditer(text or "")):
            expected.append((i, any(a < end and start < b for a, b, _ in spans), secret_scan._codes(text, start, end).tolist()))
    column = [SimpleNamespace(as_py=lambda text=text: text) for text in texts]  # Arrow strings hold no lone surrogates
    (part,) = secret_scan._read(column)
    windows = secret_scan._windows(part.characters, part.starts, part.ends, part.left, part.right)
    assert [(*x, w.tolist()) for *x, w in zip(part.owner, part.secret, windows)] == expected
    assert [[k for _, _, k in spans] for spans in part.found] == [[], ["assign"], [], [], [], [], ["access"], ["hex"], ["assign"]]


def test_gradients_are_merged_in_half_the_space():
    rng = np.random.default_rng(5)
    seen = rng.integers(0, 4, (2, 50, 1))
    a, b = np.concatenate((rng.uniform(-1, 1, (2, 50, maxent_lm.CLASSES)) * seen, seen), axis=2).astype(np.float32)
    merged = maxent_lm._merged(maxent_lm._packed(a), maxent_lm._packed(b))
    assert np.allclose(maxent_lm._unpacked(merged), a + b, atol=0.01)
    assert maxent_lm._merged(b"", merged) == maxent_lm._merged(merged, b"") == merged


def test_scores_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert maxent_lm.score_texts(none).collect() == []


def test_texts_that_share_an_id_are_kept_apart(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (5, b), (None, b + " end"), (None, None)], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.text[0] for r in kept if r.text) == ["a", "b"] and len(kept) == 3


def test_a_long_poor_address_gives_few_rules(spark):
    words = [f"{a}{b}" for a in "abcde" for b in "klmnopqr"]
    rows = [(["host:fine", f"w{i}"], False) for i in range(20)] + [(words, True), ([], True), (["host:fine"], False)]
    rules = url_rules.mined_rules(spark.createDataFrame(rows, "tokens array<string>, poor boolean")).collect()
    assert {tuple(r.tokens) for r in rules} == {tuple(words), *((w,) for w in words)}
