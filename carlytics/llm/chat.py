"""Training text of conversations, rebuilt from their event logs.

A chat service logs what happens and not what a conversation finally says: a
message starts, text streams in, a user edits, an answer is regenerated. The log
is partitioned by conversation and sorted by sequence, and one pass folds it into
final messages. The template then marks the turns and says which text is learned.

Events have `conv_id`, `turn` (the message they belong to), `seq`, `kind`, `role`
and `text`. Kinds are START (a message of `role` begins), DELTA (`text` is added),
EDIT (`text` replaces the message) and REGENERATE (the message starts afresh).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, DELTA, EDIT, REGENERATE = "start", "delta", "edit", "regenerate"
LEARNED_ROLE = "assistant"

OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"

# Strings that steer a model in common chat templates. Inside a text each gets a
# backslash after its first character, and one that has backslashes gets one more.
CONTROL = r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|</?SYS>>"
_TO_ESCAPE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
_RENDERED = re.compile(rf"{re.escape(OPEN)}(.*?){MIDDLE}(.*){re.escape(CLOSE)}", re.DOTALL)

PIECES = "conv_id bigint, turn bigint, rendered string, learned_from bigint, learned_to bigint"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One marked turn, and where in it the text to learn begins and ends."""
    head = OPEN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + MIDDLE
    body = escape(text)
    learned = (len(head), len(head) + len(body)) if role == LEARNED_ROLE else (0, 0)
    return head + body + CLOSE, *learned


def read_back(rendered: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = _RENDERED.fullmatch(rendered).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


class _Fold:
    """Folds the events of one message after another; holds one message at a time."""

    def __init__(self) -> None:
        self.at: tuple | None = None
        self.role, self.parts = "", []

    def add(self, conv_id: int | None, turn: int | None, kind: str, role: str | None, text: str | None) -> Iterator[tuple]:
        if self.at != (conv_id, turn) or kind == START:
            yield from self.done()
            self.at, self.role = (conv_id, turn), role or ""
        if kind in (EDIT, REGENERATE):
            self.parts = []
        if text:
            self.parts.append(text)

    def done(self) -> Iterator[tuple]:
        if self.at is not None:
            yield *self.at, *render(self.role, "".join(self.parts))
        self.at, self.parts = None, []


class _Digest:
    """Reads rendered turns back; holds running hashes, whatever the length of a conversation."""

    def __init__(self) -> None:
        self.conv: tuple | None = None

    def add(self, conv_id: int | None, turn: int | None, rendered: str, start: int, end: int) -> Iterator[tuple]:
        if self.conv != (conv_id,):
            yield from self.done()
            self.conv, self.turns, self.loss = (conv_id,), hashlib.sha256(), hashlib.sha256()
            self.n_turns = self.loss_chars = self.chars = 0
        role, text = read_back(rendered)
        learned = unescape(rendered[start:end])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.chars += len(rendered)

    def done(self) -> Iterator[tuple]:
        if self.conv is not None:
            yield *self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars
        self.conv = None


def _in_order(fold: Callable[[], _Fold | _Digest], schema: pa.Schema) -> Callable:
    """Feed sorted rows to a fold and pass on what it finishes, in small batches."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        state = fold()
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield from state.add(*row)
        yield from state.done()

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if size > 4_000_000 or len(held) >= 5_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)

    return folded


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log into rendered turns, one row each.

    The texts of `rendered`, joined by `turn`, are the formatted conversation;
    the characters from `learned_from` to `learned_to` of a turn count for the
    loss. Turns are dealt out by conversation and turn, so that a very long
    conversation is no burden on one task, and each holds one message at a time.

    A null text adds nothing and a null role is empty. A start opens a message of
    its own even where its turn repeats. A log that begins without a start takes
    the role of its first event. Null ids form a conversation; an empty log gives
    no rows. Columns other than those of an event are ignored.
    """
    strings = [(name, pa.string() if name == "rendered" else pa.int64()) for name in ("conv_id", "turn", "rendered", "learned_from", "learned_to")]
    return (
        events.repartition("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "seq")
        .select("conv_id", "turn", "kind", "role", "text")
        .mapInArrow(_in_order(_Fold, pa.schema(strings)), PIECES)
    )


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Read rendered turns back and sum up each conversation in one row.

    `turns_sha256` is over role, newline, text, newline of every turn, and
    `loss_sha256` over the learned texts alone. A hash needs its conversation in
    order, so one task reads each, but as a stream: it keeps no text.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    return (
        pieces.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "rendered")
        .select("conv_id", "turn", "rendered", "learned_from", "learned_to")
        .mapInArrow(_in_order(_Digest, schema), DIGESTS)
    )
