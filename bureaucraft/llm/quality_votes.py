"""Document quality by weak supervision.

Each rule looks at one statistic of the text and votes good or bad, or abstains.
Expectation-maximisation over the counts of all vote patterns estimates how often
each rule votes what for good and for bad documents, without any labels.  A
document stays if its posterior probability of being good is high enough.

All statistics are built-in SQL functions.  Only the table of vote patterns (at
most three to the number of rules) reaches the session that plans the job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.llm.rows import stored
from bureaucraft.sources import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of the words
KEEP_FROM = 0.5
TRUST = 0.95  # accuracy of a rule's votes before any are compared
GOOD_SHARE = 0.8  # expected before any rule votes


@dataclass(frozen=True)
class VotingRule:
    """Votes bad above ``bad_above`` and good up to ``good_up_to``; abstains between, and on null."""

    name: str
    value: str
    bad_above: float
    good_up_to: float = -1.0

    def vote(self) -> Column:
        value = F.expr(self.value)
        return (F.when(value > self.bad_above, F.lit("-")).when(value <= self.good_up_to, F.lit("+"))
                .otherwise(F.lit("0")))


RULES = (
    VotingRule("symbols", "n_symbols / nullif(n_words, 0)", 0.1),
    VotingRule("capitals", "n_capitals / nullif(word_chars, 0)", 0.3),
    VotingRule("exclamations", "n_exclamations / nullif(n_words, 0)", 0.2),
    VotingRule("repeated_words", "n_repeat_words / nullif(n_words, 0)", 0.2),
    VotingRule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", 0.2),
    VotingRule("word_length", "abs(word_chars / nullif(n_words, 0) - 6)", 5.0, 2.0),
)


SPACE = r"[ \t\n\x0B\f\r]"


def _without(text: str, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the statistics that the rules look at; a null text has no words.

    Steps that are read more than once are columns of their own, so that each is computed once per row.
    """
    return (docs.withColumn("__text", F.coalesce(text, F.lit("")))
            .withColumn("__words", F.array_remove(F.split("__text", f"{SPACE}+"), ""))
            .withColumn("__lines", F.filter(F.split("__text", "\n"), lambda line: line.rlike(SPACE.replace("[", "[^"))))
            .withColumn("n_words", F.size("__words").cast("bigint"))
            .withColumn("word_chars", F.char_length(F.array_join("__words", "")).cast("bigint"))
            .withColumn("n_symbols", _without("__text", "[^#*$%&|<>]+").cast("bigint"))
            .withColumn("n_capitals", _without("__text", r"\P{Lu}+").cast("bigint"))
            .withColumn("n_exclamations", (F.char_length("__text") - F.char_length(F.replace("__text", F.lit("!")))).cast("bigint"))
            .withColumn("n_lines", F.size("__lines").cast("bigint"))
            .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"))
            .withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
            .withColumn("__twos", _widened("__hashes", 1))
            .withColumn("__fours", _widened("__twos", 2))
            # A repeated window holds repeated runs of four words; texts without any, which are most, stop here.
            .withColumn("__windows", F.when(
                (F.col("n_words") > WINDOW) & (F.size(F.array_distinct("__fours")) < F.size("__fours")),
                F.slice(_widened("__fours", 4), 1, F.size("__hashes") - (WINDOW - 1))))
            .withColumn("__ordered", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.sort_array(
                F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn("n_repeat_words", _covered_words("__ordered").cast("bigint"))
            .drop("__text", "__words", "__lines", "__hashes", "__twos", "__fours", "__windows", "__ordered"))


def _widened(hashes: str, step: int) -> Column:
    """Hashes of runs twice as long: each run's hash with that of the run ``step`` words later."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _covered_words(ordered: str) -> Column:
    """Words inside windows whose hash has a neighbour with the same hash; null, for no repeats, counts 0.

    The starts of those windows, in order, each add the words that the one before does not cover.
    """
    same = lambda x, k: F.get(ordered, k)["h"] == x["h"]
    starts = F.transform(F.filter(ordered, lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False))),
                         lambda x: x["i"])
    total = F.aggregate(F.sort_array(starts), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                        lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
                        lambda acc: acc["n"])
    return F.coalesce(total, F.lit(0))


def good_probabilities(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Posterior probability of a good document for each vote pattern, by expectation-maximisation.

    ``patterns`` counts documents by their votes, one of ``+``, ``-`` and ``0`` per
    rule.  A rule's accuracy is the share of its votes that the posteriors agree
    with, averaged with TRUST: most damage is seen by one rule alone, and without
    that anchor such a rule would be outvoted.  Each vote moves the log odds from
    the expected share of good documents towards the rule's accuracy; an
    abstention says nothing.
    """
    def odds(p: float) -> float:
        return math.log(p / (1 - p))

    rules = range(len(next(iter(patterns), "")))
    accuracy = {(rule, vote): TRUST for rule in rules for vote in "+-"}
    posterior: dict[str, float] = {}
    for _ in range(rounds):
        for p in patterns:
            score = odds(GOOD_SHARE) + sum((odds(accuracy[r, v]) - odds(GOOD_SHARE)) if v == "+" else -(odds(accuracy[r, v]) + odds(GOOD_SHARE))
                                           for r, v in enumerate(p) if v != "0")
            posterior[p] = 1 / (1 + math.exp(-score))
        for rule, vote in accuracy:
            votes = {p: n for p, n in patterns.items() if p[rule] == vote}
            if votes:
                right = sum(n * (posterior[p] if vote == "+" else 1 - posterior[p]) for p, n in votes.items())
                accuracy[rule, vote] = (TRUST + right / sum(votes.values())) / 2
    return posterior


def judge_quality(docs: DataFrame, text: str = "text", rules: Sequence[VotingRule] = RULES, keep_text: bool = True) -> DataFrame:
    """Adds the statistics, votes, p_good, base_failed and kept to every row.

    base_failed holds for texts under MIN_WORDS words or with too many repeated
    ones; they are never kept.  The statistics are stored, so they are computed
    once for the vote counts and the verdicts.
    """
    rated = text_statistics(docs, text).withColumn("votes", F.concat(*[r.vote() for r in rules]))
    rated = stored(rated if keep_text else rated.drop(text), "votes")
    counts = {r["votes"]: r["count"] for r in rated.groupBy("votes").count().collect()}
    posterior = [x for item in good_probabilities(counts).items() for x in item] or ["", 0.0]
    return (rated.withColumn("p_good", F.element_at(F.create_map(*[F.lit(x) for x in posterior]), F.col("votes")))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM)))


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    return judge_quality(packed, keep_text=False).where("kept").select("row.*")


def build_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics, votes and verdict of every document."""
    judged = judge_quality(read_table(spark, base_dir, "documents", ["doc_id", "text"]), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "p_good", "votes")
