"""Benchmark texts inside documents, found through exact pieces.

A document holds a test item if some part of it differs from the item by at most
``errors`` characters.  Cut the item into ``errors + 1`` pieces: at least one of
them is then in the document unchanged.  One automaton finds all pieces of all
items in one pass over the text, and Myers' bit-parallel edit distance verifies
the surroundings of each hit.

Texts are compared in lower case with single spaces.  Test items are searched in
blocks of bounded size, so a benchmark of any length fits the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.sources import read_table

ERROR_RATE = 0.08
MIN_CHARS = 24  # shorter items occur in ordinary text
BLOCK_CHARS = 1 << 22
MATCH_SCHEMA = "doc_id bigint, item_id bigint, distance bigint, match_start bigint, match_end bigint"


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class Pattern:
    """A text to search for with up to ``errors`` edits."""

    def __init__(self, text: str, errors: int):
        self.text, self.errors = text, errors
        self.masks: dict[str, int] = {}
        for i, char in enumerate(text):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """(offset, piece) of the errors + 1 parts of about equal length."""
        count = self.errors + 1
        cuts = [len(self.text) * i // count for i in range(count + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def closest_end(self, text: str) -> tuple[int, int]:
        """(distance, end) of the part of ``text`` that is closest to the pattern, the first of several."""
        full, last = (1 << len(self.text)) - 1, 1 << (len(self.text) - 1)
        up, down, distance = full, 0, len(self.text)
        best = (distance, 0)
        for end, char in enumerate(text, 1):
            match = self.masks.get(char, 0) | down
            diagonal = (((match & up) + up) ^ up) | match
            right_up, right_down = (down | ~(diagonal | up)) & full, up & diagonal
            distance += bool(right_up & last) - bool(right_down & last)
            right_up <<= 1
            up = ((right_down << 1) | ~(diagonal | right_up)) & full
            down = right_up & diagonal & full
            if distance < best[0]:
                best = (distance, end)
        return best


class ItemFinder:
    """Finds a block of test items in texts."""

    def __init__(self, items: Sequence[tuple[int, str]]):
        self.patterns = [(item, Pattern(text, int(ERROR_RATE * len(text)))) for item, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, pattern) in enumerate(self.patterns):
            for offset, piece in pattern.pieces():
                places.setdefault(piece, []).append((i, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        if places:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, distance, start, end) of the closest place of each item held; offsets count normalised text."""
        text = normalized(text)
        tried: set[tuple[int, int]] = set()
        best: dict[int, tuple[int, int]] = {}
        for end, where in self.automaton.iter(text) if self.patterns else ():
            for i, behind in where:
                pattern = self.patterns[i][1]
                width = pattern.errors + 1
                place = (end + 1 - behind) // width
                if (i, place) in tried or best.get(i, (1,))[0] == 0:
                    continue
                tried.add((i, place))
                start = max(0, place * width - pattern.errors)
                distance, stop = pattern.closest_end(text[start:(place + 1) * width + len(pattern.text) + pattern.errors])
                if distance <= pattern.errors:
                    best[i] = min(best.get(i, (distance, start + stop)), (distance, start + stop))
        found = []
        for i, (distance, end) in sorted(best.items()):
            item, pattern = self.patterns[i]
            before = text[max(0, end - len(pattern.text) - pattern.errors):end][::-1]
            found.append((item, distance, end - Pattern(pattern.text[::-1], pattern.errors).closest_end(before)[1], end))
        return found


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """(item_id, normalised text) of all items, in blocks of about BLOCK_CHARS characters."""
    chars = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for b in range(blocks):
        rows = benchmark.where(block == b).select("item_id", "text").distinct().collect()
        items = [(r["item_id"], normalized(r["text"])) for r in rows]
        yield sorted(((i, t) for i, t in items if len(t) >= MIN_CHARS), key=lambda x: (x[1], x[0] is None, x[0]))


def _matches(batches: Iterator[pa.RecordBatch], items: Sequence[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    finder = ItemFinder(items)
    names = [c.split()[0] for c in MATCH_SCHEMA.split(", ")]
    for batch in batches:
        found = [(doc.as_py(), *match) for doc, text in zip(batch.column("doc_id"), batch.column("text"))
                 for match in finder.find(text.as_py())]
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _clean(batches: Iterator[pa.RecordBatch], items: Sequence[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    finder = ItemFinder(items)
    for batch in batches:
        yield batch.filter(pa.array([not finder.find(text.as_py()) for text in batch.column("text")], pa.bool_()))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item that it holds: ids, distance, start and end in the normalised text.

    Null and empty texts hold nothing, and items under MIN_CHARS characters are not searched for.
    """
    found = None
    for items in item_blocks(benchmark):
        part = docs.select("doc_id", "text").mapInArrow(partial(_matches, items=items), MATCH_SCHEMA)
        found = part if found is None else found.union(part)
    return found


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for items in item_blocks(benchmark):
        docs = docs.mapInArrow(partial(_clean, items=items), docs.schema)
    return docs


def build_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return benchmark_matches(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                             read_table(spark, base_dir, "benchmark", ["item_id", "text"]))
