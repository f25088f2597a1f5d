"""Chat training examples: one for every assistant reply.

Each assistant turn becomes an example whose context is all turns before it and
whose only trainable text is that reply.  Turns after the last reply follow in an
example without trainable text, so the examples hold every conversation whole.

A turn is written as START role TEXT text END.  Control strings inside roles and
texts get a backslash after their first character, and backslashes are doubled,
so no text can pass for a turn and the original can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
REPLYING = "assistant"
# Markers of this and of common other chat templates.
_CONTROL = re.compile(r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
EXAMPLE_SCHEMA = "conv_id bigint, example bigint, text string, loss_start bigint, loss_end bigint, last boolean"
DIGEST_SCHEMA = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                 "formatted_chars bigint, n_examples bigint")
BATCH_CHARS = 1 << 24


def escaped(text: str | None) -> str:
    return _CONTROL.sub(r"\g<0>\\", (text or "").replace("\\", "\\\\"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def parsed(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of an example."""
    return [(unescaped(role), unescaped(content)) for role, content in _TURN.findall(text)]


def _batches(rows: Iterable[tuple], schema: str, size_of) -> Iterator[pa.RecordBatch]:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    waiting, size = [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*waiting), fields)],
                                          names=[name for name, _ in fields])

    for row in rows:
        waiting.append(row)
        size += size_of(row)
        if size >= BATCH_CHARS or len(waiting) >= 10_000:
            yield packed()
            waiting, size = [], 0
    if waiting:
        yield packed()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Examples of conversations whose turns arrive together and in order."""
    conv, context, number, open_turns = None, "", 0, False
    first = True
    for conv_id, _, role, text in rows:
        if first or conv_id != conv:
            if open_turns:
                yield conv, number, context, 0, 0, True
            conv, context, number, open_turns, first = conv_id, "", 0, False, False
        head, body = f"{START}{escaped(role)}{TEXT}", escaped(text)
        begin = len(context) + len(head)
        context += f"{head}{body}{END}"
        open_turns = role != REPLYING
        if not open_turns:
            yield conv, number, context, begin, begin + len(body), False
            number += 1
    if open_turns:
        yield conv, number, context, 0, 0, True


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(_examples(_rows(batches)), EXAMPLE_SCHEMA, lambda row: len(row[2]))


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``conv_id, turn, role, text``, plus one for turns after the last reply.

    Returns conv_id, example (from 0), text, and the loss span loss_start to
    loss_end in code points; ``last`` marks the example without a reply.  Rows of a
    conversation stay together and in order.  Null roles and texts are empty;
    repeated turns are turns of their own, by role and text; turns without a
    conv_id form one conversation.  Conversations stream through the tasks, which
    hold one context at a time.
    """
    order = ["conv_id", "turn", "role", "text"]
    return turns.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_format, EXAMPLE_SCHEMA)


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    def summary() -> tuple:
        turns = hashlib.sha256()
        said = parsed(latest)
        for role, text in said:
            turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        return conv, len(said), turns.hexdigest(), loss_chars, loss.hexdigest(), written, count

    conv, latest, loss, loss_chars, written, count = None, "", hashlib.sha256(), 0, 0, 0
    for conv_id, example, text, start, end, _ in rows:
        if example == 0:
            if count:
                yield summary()
            conv, loss, loss_chars, written, count = conv_id, hashlib.sha256(), 0, 0, 0
        reply = unescaped(text[start:end])
        loss.update(reply.encode("utf-8", "surrogatepass"))
        latest, loss_chars, written, count = text, loss_chars + len(reply), written + len(text), count + 1
    if count:
        yield summary()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(_digests(_rows(batches)), DIGEST_SCHEMA, lambda row: 0)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Reads the output of ``reply_examples`` back: turn and loss digests of each conversation.

    All turns are parsed from the conversation's longest example, and each reply from its own.
    """
    return examples.mapInArrow(_digest, DIGEST_SCHEMA)
