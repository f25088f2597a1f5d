"""Allow or block web addresses by host rules and mined token combinations.

A host rule covers its host and all subdomains, for paths that start with the
rule's path; the longest fitting rule decides.  Addresses that no host rule fits
are judged by association rules: FP-growth mines combinations of address tokens
in the pages labelled poor, and those with enough confidence and lift over all
labelled pages block.  An inverted index, keyed by each rule's rarest token, finds the mined
rules that an address may hold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.llm.rows import stored
from bureaucraft.sources import read_table

# (host, path, verdict)
HOST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MIN_POOR_PAGES = 10  # that a rule rests on, in a table of any size
SMALL_TABLE_SHARE = 0.005  # of the labelled pages, where that is less
MIN_CONFIDENCE = 0.6
MIN_LIFT = 2.0


def url_parts(url: str) -> tuple[Column, Column]:
    """(host, path) of an address column; both are empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(F.col(url), F.instr(url, "://") + 3, F.char_length(url)))
    rest = F.coalesce(rest, F.lit(""))
    whole = F.regexp_extract(rest, "^[^?#]*", 0)
    host = F.regexp_extract(whole, "^[^/]*", 0)
    path = F.substring(whole, F.char_length(host) + 1, F.char_length(whole))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def host_rule(rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> Column:
    """struct(rule, verdict) of the longest rule that fits the columns host and path; null if none does."""
    fits = None
    for host, path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        inside = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        found = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        condition = inside & F.startswith("path", F.lit(path))
        fits = F.when(condition, found) if fits is None else fits.when(condition, found)
    return fits


def url_tokens() -> Column:
    """Distinct words of the columns host and path, those of the host marked; numbers are left out."""
    words = lambda column: F.array_remove(F.split(F.lower(column), "[^\\p{L}]+"), "")
    return F.array_distinct(F.concat(F.transform(words("host"), lambda w: F.concat(F.lit("host:"), w)), words("path")))


def _frequent_sets(poor: DataFrame, least: int) -> DataFrame:
    """(tokens, n_poor) of the token combinations that ``least`` of the poor pages hold; takes ``basket``.

    Tokens that occur in exactly the same pages are mined as one item, or a single
    address of many words would give every subset of them.  Such tokens come back
    together, and each alone where the item stands alone.
    """
    baskets = stored(poor.groupBy("basket").agg(F.count(F.lit(1)).alias("n")).withColumn("page", F.xxhash64("basket")), "poor_baskets")
    held = baskets.select("page", "n", F.explode("basket").alias("token"))
    places = [F.count(F.lit(1)), F.bit_xor("page"), F.bit_xor(F.xxhash64(F.lit(1), "page"))]
    items = (held.groupBy("token").agg(F.sum("n").alias("freq"), F.struct(*[c.alias(f"p{i}") for i, c in enumerate(places)]).alias("places"))
             .where(F.col("freq") >= least).groupBy("places").agg(F.min("token").alias("item"), F.collect_list("token").alias("together")))
    items = stored(items.select("item", "together"), "url_items")
    merged = held.join(items.select(F.col("item").alias("token")), "token").groupBy("page", "n").agg(F.collect_list("token").alias("basket"))
    merged = stored(merged.select("basket", F.explode(F.sequence(F.lit(1), F.col("n")))).select("basket"), "merged_baskets")
    # Half a page less, so that rounding never asks for one more.
    support = min(1.0, (least - 0.5) / max(1, merged.count()))
    mined = FPGrowth(itemsCol="basket", minSupport=support).fit(merged).freqItemsets.where(F.col("freq") >= least)
    whole = (mined.select("items", "freq", F.explode("items").alias("item")).join(items, "item").groupBy("items", "freq")
             .agg(F.sort_array(F.flatten(F.collect_list("together"))).alias("tokens")))
    alone = whole.where((F.size("items") == 1) & (F.size("tokens") > 1)).select(F.explode("tokens").alias("token"), "freq")
    return whole.select("tokens", F.col("freq").alias("n_poor")).union(alone.select(F.array("token"), "freq"))


def mined_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that mark poor pages, from rows of ``tokens`` and ``poor``.

    Returns tokens and key, the token by which the index finds the rule.
    """
    labelled = stored(labelled.select(F.sort_array("tokens").alias("basket"), "poor"), "baskets")
    pages, poor_pages = labelled.agg(F.count(F.lit(1)), F.count_if("poor")).first()
    least = max(1, min(MIN_POOR_PAGES, math.ceil(SMALL_TABLE_SHARE * pages)))
    mined = stored(_frequent_sets(labelled.where("poor").select("basket"), least), "token_sets")

    baskets = labelled.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    by_token = baskets.select("basket", "n", F.explode("basket").alias("key"))
    frequency = by_token.groupBy("key").agg(F.sum("n").alias("freq"))
    keyed = (mined.select("tokens", "n_poor", F.explode("tokens").alias("key")).join(frequency, "key")
             .groupBy("tokens", "n_poor").agg(F.min_by("key", F.struct("freq", "key")).alias("key")))
    seen = (by_token.join(keyed, "key").where(F.size(F.array_except("tokens", "basket")) == 0)
            .groupBy("tokens", "n_poor", "key").agg(F.sum("n").alias("n")))
    needed = max(MIN_CONFIDENCE, MIN_LIFT * poor_pages / max(1, pages))
    return seen.where(F.col("n_poor") >= needed * F.col("n")).select("tokens", "key")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """Verdict for every page; takes ``page_id, url`` and labels ``page_id, quality`` (0 is poor).

    Returns page_id, host, path, rule (the host rule that decided, or null),
    verdict, and mined (the token combination that blocked, or null).  Pages that
    no rule fits are allowed.  Equal addresses get equal verdicts and are judged once.
    """
    host, path = url_parts("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    poor = labels.groupBy("page_id").agg((F.min("quality") == 0).alias("poor")).where("poor IS NOT NULL")
    index = stored(mined_rules(parsed.join(poor, "page_id").select(url_tokens().alias("tokens"), "poor")), "url_rules")

    judged = parsed.withColumn("__fit", host_rule(rules))
    open_urls = judged.where("__fit IS NULL").select("host", "path").distinct().withColumn("__tokens", url_tokens())
    hits = (open_urls.select("host", "path", "__tokens", F.explode("__tokens").alias("key")).join(index, "key")
            .where(F.size(F.array_except("tokens", "__tokens")) == 0)
            .groupBy("host", "path").agg(F.min(F.array_join("tokens", " ")).alias("mined")))
    return (judged.join(hits, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("__fit.rule").alias("rule"),
                    F.coalesce(F.col("__fit.verdict"), F.when(F.col("mined").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
                    F.when(F.col("__fit").isNull(), F.col("mined")).alias("mined")))


def build_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for every page's address, with the quality labels as evidence."""
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"]).withColumnRenamed("doc_id", "page_id")
    return judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]), labels)
