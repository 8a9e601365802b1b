"""Rebuild chats from their event log and render them for training.

A log has an event for everything that happened to a message: `message` starts it,
`delta` appends streamed text, `edit` replaces the text, `regenerate` discards it so that new
deltas fill it. The log is partitioned by message, sorted by sequence number and folded.
Each message is then rendered by itself, so a long chat is no larger a task than a short one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.common import configure_text

HEAD, TAIL = "### ", " </turn>\n"
#: The loss falls on the texts of this role.
LEARNED_ROLE = "assistant"

#: Strings that have a meaning in the template, their first characters, and what stands for these.
_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_CODES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}
_CODED = re.compile(r"\\([bhlc])")
_PLAIN = {code[1]: char for char, code in _CODES.items()}

_MESSAGE = "conv_id long, turn long, message long, role string, text string"
_RENDERED = "conv_id long, turn long, message long, formatted string, loss_start long, loss_end long"


def escape(text: str) -> str:
    """`text` without the template's control strings; ``unescape`` gives it back."""
    return _CONTROL.sub(lambda m: _CODES[m[0]], text)


def unescape(text: str) -> str:
    return _CODED.sub(lambda m: _PLAIN[m[1]], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and where the text under the loss mask begins and ends."""
    head, body = f"{HEAD}{escape(role).replace(':', _CODES[':'])}: ", escape(text)
    start = len(head)
    return head + body + TAIL, start, start + len(body) * (role == LEARNED_ROLE)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs in a rendered chat or message."""
    found = []
    for turn in formatted.split(TAIL)[:-1]:
        role, _, text = turn.removeprefix(HEAD).partition(": ")
        found.append((unescape(role), unescape(text)))
    return found


def _fold(batches):
    """One row for each message, from its events in order; only the message at hand is held."""
    import pyarrow as pa

    names = ("conv_id", "turn", "message", "role", "text")
    current, role, parts, done = None, None, [], []

    def batch_of(rows):
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for *key, event, its_role, text in zip(*(batch.column(c).to_pylist() for c in (*names[:3], "event", "role", "text"))):
            if key != current:
                if current is not None:
                    done.append((*current, role or "", "".join(parts)))
                current, role, parts = key, None, []
            role = its_role if its_role is not None else role
            if event != "delta":
                parts.clear()
            parts.append(text or "")
        if done:
            yield batch_of(done)
            done = []
    if current is not None:
        yield batch_of([(*current, role or "", "".join(parts))])


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log with conv_id, turn, message, seq, event, role and text.

    `turn` orders a chat's messages and `message` tells those of one turn apart. A null
    text is empty, a null role is the message's earlier one or empty, null ids are an id of their
    own, and events of an unknown kind replace the text as an edit does.
    """
    keys = ["conv_id", "turn", "message"]
    return (
        events.select(*keys, "seq", "event", "role", "text")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "seq")
        .mapInArrow(_fold, _MESSAGE)
    )


def _render(batches):
    import pyarrow as pa

    for batch in batches:
        rows = [render(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
        if rows:
            formatted, start, end = zip(*rows)
            arrays = [*batch.columns[:3], pa.array(formatted), pa.array(start, pa.int64()), pa.array(end, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _RENDERED.split(", ")])


def format_chats(events: DataFrame) -> DataFrame:
    """Each final message in the template, with its span of text under the loss mask.

    A chat is its rows' `formatted` one after another in order of turn and message.
    """
    configure_text(events.sparkSession)
    return fold_events(events).mapInArrow(_render, _RENDERED)


def _digest(batches):
    """Read rendered chats back in order, updating the checksums of the chat at hand."""
    import hashlib

    import pyarrow as pa

    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    current, state, done = None, None, []

    def finished():
        turns, turn_hash, loss, loss_hash, chars = state
        return (*current, turns, turn_hash.hexdigest(), loss, loss_hash.hexdigest(), chars)

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))
        for conv_id, formatted, start, end in zip(*columns):
            if current != (conv_id,):
                if current is not None:
                    done.append(finished())
                current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            learned = unescape(formatted[start:end])
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
        if done:
            yield batch_of(done)
            done = []
    if current is not None:
        yield batch_of([finished()])


def chat_digests(rendered: DataFrame) -> DataFrame:
    """Per chat, read back from its rendered messages: turns, text under the loss mask, checksums.

    A checksum needs a chat's messages in order in one task, which streams them and holds one
    batch at a time.
    """
    return (
        rendered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "message")
        .mapInArrow(
            _digest,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
