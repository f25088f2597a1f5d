"""Spelling variants: words of a corpus that are one edit apart, and the form each most likely stands for.

The vocabulary is an acceptor: a finite-state machine that reads exactly its words.
Composed with a transducer that makes one edit, and with the acceptor again, it
accepts the pairs of words that differ by one inserted, deleted or replaced code
point.

The composed machine is enumerated in parts.  A pair first agrees on a prefix, then
the edit happens, then the rest agrees.  All words behind one prefix form a part of
their own as soon as they are few enough.  Edits nearer to the start of a word leave
a rest without any edits, so such pairs meet on the word without the edited code
point.  Either way no part grows with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bureaucraft.llm.rows import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
BETWEEN = "[^A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5  # code points
MIN_COUNT = 3
PART_WORDS = 2000  # words behind one prefix that are enumerated together
PLACES = 12  # places of a word looked at in one pass
TIMES_MORE = 2  # how much more frequent a form must be than its variant
TEXT_PART = 1 << 20  # characters cut at once
PARTS_MERGED = 8  # parts whose words are held apart at most


def _parts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts of about TEXT_PART characters together; longer texts are cut between runs of letters."""
    part, size = [], 0
    for text in texts:
        at = 0
        while at < len(text):
            end = at + TEXT_PART
            if run := RUN.match(text, end):
                end = run.end()
            part.append(text[at:end])
            size += len(part[-1])
            at = end
            if size >= TEXT_PART:
                yield part
                part, size = [], 0
    if part:
        yield part


def _word_counts(texts: list[str], min_length: int) -> pa.Table:
    """Lower-cased runs of letters with their number of occurrences."""
    words = pc.split_pattern_regex(pc.ascii_lower(pa.array(texts, pa.string())), BETWEEN).flatten()
    counts = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), max(1, min_length))))
    return pa.table(counts.flatten(), ["word", "n"])


def _merged(counts: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(counts).group_by("word", use_threads=False).aggregate([("n", "sum")])
    return merged.select(["word", "n_sum"]).rename_columns(["word", "n"])


def vocabulary(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of whole texts with their number of occurrences: ``word``, ``n``.

    A word is a maximal run of letters with A-Z lower-cased.  Words shorter or rarer
    than the limits are left out.  A null text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for part in _parts(value.as_py() or "" for value in batch.column(0)):
                seen.append(_word_counts(part, min_length))
                if len(seen) == PARTS_MERGED:
                    seen = [_merged(seen)]
            if seen:
                yield from _merged(seen).to_batches()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The smallest deterministic machine that accepts exactly the given words.

    An arc reads a string: all code points up to the next place where words part or
    end.  States with equal arcs are one state, so what is found for one serves all.
    """

    def __init__(self, words: list[str]):
        self._states: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[tuple[tuple[str, int], ...]] = []
        self.start = self._state(sorted(set(words)), 0)

    def _state(self, words: list[str], depth: int) -> int:
        """The state that reads what follows after ``depth`` code points of the sorted words."""
        final = len(words[0]) == depth
        arcs, at = [], int(final)
        while at < len(words):
            end, letter = at + 1, words[at][depth]
            while end < len(words) and words[end][depth] == letter:
                end += 1
            # In sorted words, what the first and the last share is shared by all.
            label = commonprefix((words[at][depth:], words[end - 1][depth:]))
            arcs.append((label, self._state(words[at:end], depth + len(label))))
            at = end
        key = (final, *arcs)
        if key not in self._states:
            self._states[key] = len(self.final)
            self.final.append(final)
            self.arcs.append(tuple(arcs))
        return self._states[key]


def one_edit_pairs(words: list[str]) -> list[tuple[str, str]]:
    """All pairs of different words that are one edit apart, each once.

    Walks the composition of the words' acceptor, a one-edit transducer and the
    acceptor: pairs of states, before or after the edit.  An inserted code point is
    placed as late as possible, so every pair has a single path, and its edit lies
    where the two words part.
    """
    if not words:
        return []
    acceptor = Acceptor(words)
    final, arcs = acceptor.final, acceptor.arcs

    @lru_cache(maxsize=None)
    def shared(ahead: str, state: int, other_ahead: str, other: int) -> tuple[str, ...]:
        """Endings read by both sides, each with some code points ahead of its next state: the edit is spent."""
        both = min(len(ahead), len(other_ahead))
        read = ahead[:both]
        if read != other_ahead[:both]:
            return ()
        ahead, other_ahead = ahead[both:], other_ahead[both:]
        if ahead or other_ahead:
            waiting, pending = (other, ahead) if ahead else (state, other_ahead)
            for label, after in arcs[waiting]:
                if label[0] == pending[0]:
                    rest = shared(ahead, state, label, after) if ahead else shared(label, after, other_ahead, other)
                    return tuple(read + r for r in rest)
            return ()
        found = [read] if final[state] and final[other] else []
        for label, after in arcs[state]:
            for other_label, other_after in arcs[other]:
                if label[0] == other_label[0]:
                    found += [read + r for r in shared(label, after, other_label, other_after)]
        return tuple(found)

    @lru_cache(maxsize=None)
    def edited(state: int) -> tuple[tuple[str, str], ...]:
        """Pairs of endings of one state that differ by one edit."""
        found = [(label + a, label + b) for label, after in arcs[state] for a, b in edited(after)]
        for i, (label, after) in enumerate(arcs[state]):
            letter, ahead = label[0], label[1:]
            if final[state] and not ahead and final[after]:
                found.append(("", letter))
            for j, (other, behind) in enumerate(arcs[state]):
                if i != j:
                    found += [(rest, letter + rest) for rest in shared(other, behind, ahead, after)]
                if i < j:
                    found += [(letter + rest, other[0] + rest) for rest in shared(ahead, after, other[1:], behind)]
        return tuple(found)

    return list(edited(acceptor.start))


def _crowded_places(words: DataFrame, part_words: int) -> DataFrame:
    """The places of each word before which it agrees with too many others: ``word``, ``n``, ``depth``.

    They are a word's first places; later ones are looked at only for words that are crowded so far.
    """
    found, ahead, start = None, words, 0
    while found is None or not ahead.isEmpty():
        places = F.sequence(F.lit(start), F.least(F.char_length("word"), F.lit(start + PLACES - 1)))
        spread = ahead.select("word", "n", F.explode(places).alias("depth")).withColumn("prefix", F.substring("word", F.lit(1), F.col("depth")))
        # Stored first, so that Spark knows their size and leaves the words where they are if these prefixes are few.
        crowded = stored(spread.groupBy("prefix").count().where(F.col("count") > part_words).select("prefix"), "crowded_prefixes")
        spread = stored(spread.join(crowded, "prefix").select("word", "n", "depth"), "spelling_places")
        found = spread if found is None else found.unionByName(spread)
        start += PLACES
        ahead = spread.where((F.col("depth") == start - 1) & (F.char_length("word") >= start)).select("word", "n")
    return found


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word``, ``n``, ``near``, ``near_n``.

    Takes distinct words with a number ``n``.  A word's part begins at its first place
    that isn't crowded; both words of a pair have the same one up to their edit.
    """
    crowded = _crowded_places(words, part_words)
    depths = words.select("word", "n", F.lit(0).alias("depth")).unionByName(crowded.select("word", "n", (F.col("depth") + 1).alias("depth")))
    parts = depths.groupBy("word", "n").agg(F.max("depth").alias("depth")).where(F.col("depth") <= F.char_length("word"))
    inside = (parts.select(F.substring("word", F.lit(1), F.col("depth")).alias("part"), "word", "n")
              .groupBy("part").applyInPandas(_pairs_of_part, "word string, n bigint, near string, near_n bigint"))
    return inside.unionByName(_early_edits(crowded))


def _pairs_of_part(part: pd.DataFrame) -> pd.DataFrame:
    n = dict(zip(part["word"], part["n"]))
    pairs = one_edit_pairs(list(n))
    rows = [(a, n[a], b, n[b]) for a, b in pairs] + [(b, n[b], a, n[a]) for a, b in pairs]
    return pd.DataFrame(rows, columns=["word", "n", "near", "near_n"])


def _early_edits(places: DataFrame) -> DataFrame:
    """Pairs whose edit is at the given places (``word``, ``n``, ``depth``).

    Words meet on the place and on what is left without the code point there.  A
    group holds one word for each letter at most, and the word that lacks it.
    """
    letter = F.substring("word", F.col("depth") + 1, F.lit(1))
    rest = F.substring("word", F.col("depth") + 2, F.char_length("word"))
    held = places.where(F.col("depth") < F.char_length("word")).select(
        "depth", F.concat(F.substring("word", F.lit(1), F.col("depth")), rest).alias("left_over"), "word", "n", letter.alias("letter"),
        (letter == F.substring(rest, 1, 1)).alias("doubled"))
    lacking = places.select("depth", F.col("word").alias("left_over"), "word", "n", F.lit("").alias("letter"), F.lit(False).alias("doubled"))
    group = Window.partitionBy("depth", "left_over")
    member = F.struct("word", "n", "letter", "doubled")
    met = held.unionByName(lacking).withColumn("others", F.collect_list(member).over(group)).where(F.size("others") > 1)
    met = met.select("word", "n", "letter", "doubled", F.explode("others").alias("other")).where(F.col("other.word") != F.col("word"))
    # A code point inserted into a run of equal ones counts at the run's end only.
    replaced = (F.col("letter") != "") & (F.col("other.letter") != "")
    inserted = ~F.when(F.col("letter") == "", F.col("other.doubled")).otherwise(F.col("doubled"))
    return met.where(replaced | inserted).select("word", "n", F.col("other.word").alias("near"), F.col("other.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from word to word to the last: ``word``, ``root``.

    Each pass doubles the steps taken.  A form is more frequent than its word by a
    fixed factor, so chains are short and never closed.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = stored(reached, "spelling_roots")
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, times_more: int = TIMES_MORE, part_words: int = PART_WORDS) -> DataFrame:
    """The form and root of every word, from distinct words with their counts (``word``, ``n``).

    A word's form is the most frequent word one edit away, the first in code-point
    order among equals, if it occurs at least ``times_more`` times as often; otherwise
    null.  Its root is the last word reached by following forms, or the word itself.
    n_near counts the words one edit away and form_n is the form's count.
    """
    if times_more <= 1:
        raise ValueError("times_more must be above 1, or two words could be each other's form")
    words = stored(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words, part_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left")
    wins = -F.col("best.less") >= times_more * F.col("n")
    judged = stored(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                  F.when(wins, F.col("best.form")).alias("form"), F.when(wins, -F.col("best.less")).alias("form_n")), "spelling_forms")
    roots = _roots(judged.where("form is not null"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
