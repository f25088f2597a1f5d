"""Secrets in texts: patterns, and a character network for what they miss.

Patterns find assigned secrets, access keys and long hexadecimal strings.  Every
other token of eight or more characters is a candidate: a small convolutional network reads
it with its surrounding text and estimates whether it is a secret.

The network learns from labelled findings.  On findings held back from training,
its scores are calibrated, and the threshold is the highest that still finds the
wanted share of secrets.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaucraft.llm.rows import stored
from bureaucraft.sources import read_table

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGNED = ("passw", "secret", "token", "api_key", "apikey")  # one of them is in every match, whatever its case
# Runs are maximal, so asking for the least length at their start drops the same matches as measuring them.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f][0-9a-f]{31,}")  # a single class at the start lets the search skip other characters

CONTEXT = 24  # characters read on either side
MAX_FINDINGS = 4000  # labelled findings that a network is fitted on
MIN_RECALL = 0.95
MIN_LENGTH = 8  # of candidates
FILTERS, WIDTH, CODES = 24, 5, 128
PIECE = 128  # characters of a window read in one row
WINDOWS = 2048  # read side by side
TEXT_PART = 1 << 18  # characters of short texts searched for candidates together
_IN_CANDIDATE = np.isin(np.arange(CODES), [ord(c) for c in "+/_.=-" + string.ascii_letters + string.digits])


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' matches; offsets count code points."""
    lowered = text.lower()
    named = any(name in lowered for name in _ASSIGNED)
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8] if named else []
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _characters(text: str) -> np.ndarray:
    """A code from 1 to 127 for each character; all others than ASCII share one."""
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((raw > 0) & (raw < CODES), raw, 1).astype(np.uint8)


def _candidates(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the candidates, in order."""
    inside = np.zeros(len(characters) + 2, np.int8)
    inside[1:-1] = _IN_CANDIDATE.take(characters)
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= MIN_LENGTH
    return starts[long], ends[long]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    starts, ends = _candidates(_characters(text))
    return list(zip(starts.tolist(), ends.tolist()))


def _windows(characters: np.ndarray, starts: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """The codes from ``left`` to ``right`` of each candidate; those of the candidate itself are marked by an offset."""
    sizes = right - left
    stops = np.cumsum(sizes)
    at = np.arange(sizes.sum()) + np.repeat(left - stops + sizes, sizes)
    own = (at >= np.repeat(starts, sizes)) & (at < np.repeat(ends, sizes))
    codes = characters[at] + own * np.uint8(CODES)
    return [codes[a:b] for a, b in zip((stops - sizes).tolist(), stops.tolist())]


def _codes(text: str, start: int, end: int) -> np.ndarray:
    span = np.array([[start], [end], [max(0, start - CONTEXT)], [min(len(text), end + CONTEXT)]])
    return _windows(_characters(text), *span)[0]


@dataclass
class Candidates:
    """The candidates of some texts, as places in the codes of all these texts."""

    texts: list[str]
    characters: np.ndarray
    first: np.ndarray  # where each text begins
    found: list[list[tuple[int, int, str]]]  # the patterns' spans of each text
    starts: np.ndarray
    ends: np.ndarray
    left: np.ndarray  # with the context
    right: np.ndarray
    owner: np.ndarray  # number of the text
    secret: np.ndarray  # whether a pattern's span overlaps it


def _read(column: pa.Array) -> Iterator[Candidates]:
    """Candidates of all texts in order, of about TEXT_PART characters together; a null text is an empty one."""
    texts, size = [], 0
    for i, value in enumerate(column, 1):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= TEXT_PART or i == len(column):
            characters = _characters("\n".join(texts))
            starts, ends = _candidates(characters)
            stop = np.cumsum([len(text) + 1 for text in texts]) - 1
            first = np.append(0, stop[:-1] + 1)
            owner = np.searchsorted(stop, starts)
            found, secret = [pattern_spans(text) for text in texts], np.zeros(len(starts), bool)
            for begin, spans in zip(first, found):
                for a, b, _ in spans:
                    secret[np.searchsorted(ends, begin + a, "right"):np.searchsorted(starts, begin + b)] = True
            left, right = np.maximum(starts - CONTEXT, first[owner]), np.minimum(ends + CONTEXT, stop[owner])
            yield Candidates(texts, characters, first, found, starts, ends, left, right, owner, secret)
            texts, size = [], 0


@dataclass
class SecretNetwork:
    """One convolution over characters, the strongest response of each filter, and a logistic output."""

    kernel: np.ndarray  # (WIDTH, 2 * CODES, FILTERS)
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def _responses(self, windows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gap = np.zeros(WIDTH - 1, np.uint8)
        codes = np.concatenate([part for window in windows for part in (window, gap)])
        starts = np.cumsum([0] + [len(w) + WIDTH - 1 for w in windows[:-1]])
        at = len(codes) - WIDTH + 1
        out = np.zeros((len(codes), FILTERS))
        for k in range(WIDTH):
            out[:at] += self.kernel[k][codes[k:k + at]]
        out[codes == 0] = 0  # between windows
        return codes, starts, np.maximum(out, 0)

    def logits(self, windows: Sequence[np.ndarray]) -> np.ndarray:
        """The output before the logistic step.

        Windows lie side by side, the longest first, and are read place by place.
        Those longer than PIECE are cut into several rows, so a window of any length fits.
        """
        if not windows:
            return np.zeros(0)
        kernel, lengths = self.kernel.astype(np.float32), np.array([len(w) for w in windows])
        pieces = -(-lengths // PIECE)
        first = np.cumsum(pieces) - pieces
        skipped = PIECE * (np.arange(pieces.sum()) - np.repeat(first, pieces))
        ahead = np.repeat(lengths, pieces) - skipped  # characters from a row's start to its window's end
        order = np.argsort(-ahead)
        begin = (np.repeat(np.cumsum(lengths) - lengths, pieces) + skipped)[order]
        codes = np.concatenate([*windows, np.zeros(PIECE + WIDTH, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(codes, PIECE + WIDTH - 1)[begin]
        rows *= np.arange(rows.shape[1]) < ahead[order, None]
        places = np.ascontiguousarray(rows.T)
        strongest = np.zeros((len(rows), FILTERS), np.float32)
        for place in range(min(PIECE, ahead.max())):
            still = np.searchsorted(-ahead[order], -place)  # rows that reach this place
            out = kernel[0].take(places[place, :still], axis=0)
            for k in range(1, WIDTH):
                out += kernel[k].take(places[place + k, :still], axis=0)
            np.maximum(strongest[:still], out, out=strongest[:still])
        return np.maximum.reduceat(strongest[np.argsort(order)], first) @ self.weights + self.bias

    def probabilities(self, windows: Sequence[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(windows) + self.shift, -50, 50)))

    def learn(self, windows: Sequence[np.ndarray], labels: np.ndarray, rate: float) -> None:
        """One gradient step; each filter learns at the place of its strongest response."""
        codes, starts, out = self._responses(windows)
        ends = [*starts[1:], len(out)]
        places = np.array([a + out[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
        pooled = out[places, np.arange(FILTERS)]
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -50, 50))) - labels) / len(labels)
        inner = error[:, None] * self.weights * (pooled > 0)
        for k in range(WIDTH):
            np.subtract.at(self.kernel[k], (codes[np.minimum(places + k, len(codes) - 1)], np.arange(FILTERS)), rate * inner)
        self.weights = self.weights - rate * (pooled.T @ error + 1e-4 * self.weights)
        self.bias -= rate * error.sum()


def fit_network(windows: Sequence[np.ndarray], labels: Sequence[bool], min_recall: float = MIN_RECALL, passes: int = 30) -> SecretNetwork:
    """A network fitted on four fifths of the findings, calibrated and given its threshold on the rest.

    Without secrets or without other findings on both sides it never reports anything.
    """
    rng = np.random.default_rng(11)
    truth = np.array(labels, float)
    network = SecretNetwork(rng.normal(0, 0.1, (WIDTH, 2 * CODES, FILTERS)), rng.normal(0, 0.3, FILTERS), 0.0)
    order = rng.permutation(len(truth))
    held, used = order[::5], np.delete(order, np.s_[::5])
    if min(truth[held].sum(), (1 - truth[held]).sum(), truth[used].sum(), (1 - truth[used]).sum()) if len(truth) else 0:
        for _ in range(passes):
            rng.shuffle(used)
            for part in np.array_split(used, max(1, len(used) // 32)):
                network.learn([windows[i] for i in part], truth[part], 0.5)
        logits = network.logits([windows[i] for i in held])
        for _ in range(500):  # logistic calibration
            error = 1 / (1 + np.exp(-np.clip(network.slope * logits + network.shift, -50, 50))) - truth[held]
            network.slope -= 0.05 * float((error * logits).mean())
            network.shift -= 0.05 * float(error.mean())
        secret = np.sort(network.probabilities([windows[i] for i in held])[truth[held] == 1])
        network.threshold = float(secret[int((1 - min_recall) * len(secret))])
        return network
    network.threshold = 2.0
    return network


def labelled_findings(docs: DataFrame, limit: int = MAX_FINDINGS) -> list[tuple[np.ndarray, bool]]:
    """Candidates of the documents with the patterns' verdict as their label, ``limit`` at most of each.

    Half of the secrets are shown without the words around them, so that the
    network also learns what secrets look like where no name gives them away.
    """
    schema = "text string, start bigint, stop bigint, secret boolean, place bigint"
    found = stored(docs.select("text").mapInArrow(partial(_findings, limit=limit), schema), "findings")
    rows = []
    for secret in (True, False):
        rows += found.where(F.col("secret") == secret).orderBy("place", "text").limit(limit).collect()
    return [(_codes(r["text"], r["start"], r["stop"]), r["secret"]) for r in rows]


def _findings(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The task's first findings by place and text, ``limit`` at most of each label: no others can be among the first of all."""
    first: dict[bool, list[tuple]] = {True: [], False: []}
    last = {True: math.inf, False: math.inf}  # the place that a finding must not exceed

    def cut(label: bool) -> None:
        first[label] = heapq.nsmallest(limit, first[label], key=lambda r: (r[4], r[0]))
        last[label] = first[label][-1][4] if len(first[label]) == limit else math.inf

    for part in (part for batch in batches for part in _read(batch.column("text"))):
        begin = part.first[part.owner]
        columns = (part.owner, part.secret, part.starts - begin, part.ends - begin, part.left - begin, part.right - begin)
        for owner, secret, start, end, left, right in zip(*(c.tolist() for c in columns)):
            around = part.texts[owner][left:right]
            place = int.from_bytes(hashlib.blake2b(around.encode("utf-8", "surrogatepass"), digest_size=7).digest(), "big")
            if place > last[secret]:
                continue
            if secret and place % 2:
                first[secret].append((around[start - left:end - left], 0, end - start, True, place))
            else:
                first[secret].append((around, start - left, end - left, secret, place))
            if len(first[secret]) >= 2 * limit:
                cut(secret)
    cut(True)
    cut(False)
    columns = list(zip(*(first[True] + first[False]))) or [[]] * 5
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()))],
                                     names=["text", "start", "stop", "secret", "place"])


def _scan(batches: Iterator[pa.RecordBatch], network: SecretNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for part in _read(batch.column("text")):
            unknown = np.flatnonzero(~part.secret)
            for at in range(0, len(unknown), WINDOWS):
                some = unknown[at:at + WINDOWS]
                windows = _windows(part.characters, part.starts[some], part.ends[some], part.left[some], part.right[some])
                for i in some[network.probabilities(windows) >= network.threshold]:
                    owner = part.owner[i]
                    start, end = int(part.starts[i] - part.first[owner]), int(part.ends[i] - part.first[owner])
                    part.found[owner] = sorted([*part.found[owner], (start, end, "learned")], key=lambda s: (s[0], KINDS.index(s[2])))
            found += part.found
        spans = pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in row] for row in found],
                         pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], names=["doc_id", "secrets"])


def scan_secrets(docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """doc_id and secrets, the spans (kind, start, end) of every row's whole text, by start and kind.

    Offsets count code points.  Null and empty texts hold nothing; repeated rows are scanned each.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, network=network), "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def build_document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    findings = labelled_findings(docs)
    network = fit_network([w for w, _ in findings], [secret for _, secret in findings])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return scan_secrets(docs, network).select(
        "doc_id", *map(count, KINDS),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"), joined("secrets").alias("spans"))
