"""Language of web pages from text, markup, address suffix and host together.

The evidence is fused by Bayes' rule.  The text gives a likelihood per language
from character trigrams.  The language that the markup declares counts as far as
declarations agree with texts.  The prior comes from the host's other pages, is
smoothed towards its address suffix, and that towards all pages, so a host with
few pages follows its suffix.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.llm.rows import stored
from bureaucraft.llm.url_rules import url_parts
from bureaucraft.sources import read_table

BUCKETS = 1 << 12
STRENGTH = 5.0  # pages that a broader group counts for in a prior
UNKNOWN = "und"  # the only language of a model without labelled text
TEMPER = 1 / 3  # neighbouring trigrams share two of three characters
CHUNK = 1 << 20

_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", re.IGNORECASE)


def page_text(markup: str | None) -> str:
    """The page's text without tags, scripts, styles and comments."""
    return html.unescape(_MARKUP.sub(" ", markup or ""))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of hashed three-character runs occurs; letters count in lower case, other characters as spaces."""
    letters = re.sub(r"[\W\d_]+", " ", (text or "").lower())
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(letters), CHUNK):
        codes = np.frombuffer(letters[at:at + CHUNK + 2].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        runs = codes[:-2] * np.uint64(0x9E3779B1) ^ codes[1:-1] * np.uint64(0x85EBCA77) ^ codes[2:] * np.uint64(0xC2B2AE3D)
        runs = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        counts += np.bincount(runs.astype(np.intp), minlength=BUCKETS)
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            totals[lang] = totals.get(lang, 0) + trigram_counts(text.as_py())
            if len(totals) > 200:  # a long tail of labels is passed on before it fills the task
                yield from _counted(totals)
                totals = {}
    yield from _counted(totals)


def _counted(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(counts[seen])],
                                         names=["lang", "bucket", "n"])


def fit_text_model(docs: DataFrame) -> dict[str, np.ndarray]:
    """Log probabilities of the trigram buckets by language, from rows of ``text`` and ``lang``.

    Every labelled language is kept; one more of each trigram smooths those with little text.
    Null and blank labels are left out.  Without any labelled text every page is of UNKNOWN language.
    """
    counts = stored(docs.where("trim(lang) != ''").select("lang", "text").mapInArrow(_count, "lang string, bucket bigint, n bigint")
                    .groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "trigrams")
    found = counts.toArrow()
    langs = found.column("lang").combine_chunks().dictionary_encode()
    names = langs.dictionary.to_pylist()
    seen = np.ones((len(names), BUCKETS))
    seen[langs.indices.to_numpy(), found.column("bucket").to_numpy()] += found.column("n").to_numpy()
    model = dict(sorted(zip(names, seen))) or {UNKNOWN: np.ones(BUCKETS)}
    return {lang: np.log(x / x.sum()) for lang, x in model.items()}


def _read_pages(batches: Iterator[pa.RecordBatch], model: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    table = np.array(list(model.values())).T
    for batch in batches:
        declared, scores = [], []
        for value in batch.column("html"):
            markup = value.as_py()
            found = _DECLARED.search(markup or "")
            declared.append(found[1].lower() if found else None)
            scores.append((trigram_counts(page_text(markup)) @ table * TEMPER).tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("host"), pa.array(declared, pa.string()), pa.array(scores, pa.list_(pa.float64()))],
            names=["page_id", "host", "declared", "likelihoods"])


def identify_languages(pages: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Language of every page of ``page_id, url, html``.

    Returns page_id, lang, probability, text_lang (by text alone), declared, host
    and suffix.  A page without text follows its markup and host; null addresses
    share the empty host; ties go to the first language by name.
    """
    langs = list(model)
    if not langs:
        raise ValueError("the text model knows no language")
    host, _ = url_parts("url")
    read = pages.select("page_id", host.alias("host"), "html").mapInArrow(
        partial(_read_pages, model=model), "page_id bigint, host string, declared string, likelihoods array<double>")
    names = F.array(*map(F.lit, langs))
    best = lambda scores: F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))
    read = (read.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("text_lang", best(F.col("likelihoods")))
            .withColumn("__said", F.when(F.col("declared").isin(langs), F.col("declared")).otherwise("")))
    read = stored(read, "page_languages")

    agreement = {(r["__said"], r["text_lang"]): r["count"] for r in read.groupBy("__said", "text_lang").count().collect()}
    by_lang = dict.fromkeys(langs, 0)
    for (_, lang), n in agreement.items():
        by_lang[lang] += n
    base = F.array(*[F.lit((n + 1) / (sum(by_lang.values()) + len(langs))) for n in by_lang.values()])
    by_host = read.groupBy("suffix", "host", "text_lang").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = F.map_from_entries(F.collect_list(F.struct("text_lang", "n"))).alias("found")
    own = F.transform(names, lambda lang: F.coalesce(F.try_element_at("found", lang), F.lit(0.0)))

    def smoothed(counts: Column, broader: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, broader, lambda n, b: (n + STRENGTH * b) / (size + STRENGTH))

    by_suffix = (by_host.groupBy("suffix", "text_lang").agg(F.sum("n").alias("n")).groupBy("suffix").agg(found)
                 .select("suffix", smoothed(own, base).alias("broader")))
    priors = by_host.groupBy("suffix", "host").agg(found).join(by_suffix, "suffix").select("host", smoothed(own, F.col("broader")).alias("prior"))

    said = ["", *langs]
    declared = pages.sparkSession.createDataFrame(
        [(s, [float(np.log((agreement.get((s, lang), 0) + 1) / (by_lang[lang] + len(said)))) for lang in langs]) for s in said],
        "__said string, __declared array<double>")

    scores = F.zip_with(F.zip_with("likelihoods", "prior", lambda t, p: t + F.log(p)), "__declared", lambda a, b: a + b)
    fused = read.join(priors, "host").join(F.broadcast(declared), "__said").withColumn("__scores", scores)
    weight = F.aggregate("__scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("__scores")))
    return fused.select("page_id", best(F.col("__scores")).alias("lang"), (1 / weight).alias("probability"),
                        "text_lang", "declared", "host", "suffix")


def build_page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every page, with a text model from the documents' languages."""
    model = fit_text_model(read_table(spark, base_dir, "documents", ["text", "lang"]))
    return identify_languages(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]), model)
