"""Formats conversations as plain text for training, proven by parsing it back.

A turn is ``### Role: text </turn>`` and a line end. The same grammar is parsed
by a small deterministic parser. A turn is rendered as it stands first; only if
the parser does not give back exactly that turn, its control strings get a
backslash, and so on until it does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B

TURN_END = " </turn>\n"
#: What must not stand unescaped inside a text: a role marker or a turn's end, after any backslashes.
CONTROL = re.compile(r"(\\*)(###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*)(###|</turn>)")
_HEAD = re.compile(r"### ((?:[^:\\\n]|\\.)*): ", re.DOTALL)
_ROLE_CODES = {"\\": "\\\\", ":": "\\.", "\n": "\\n"}


def _escape(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role_name(role: str) -> str:
    name = "".join(_ROLE_CODES.get(c, c) for c in role)
    return name[:1].upper() + name[1:] if role[:1].islower() and role[:1].upper().lower() == role[:1] and len(role[:1].upper()) == 1 else "\\_" + name


def _role(name: str) -> str:
    plain = name.startswith("\\_")
    name = re.sub(r"\\([\\.n])", lambda m: {"\\": "\\", ".": ":", "n": "\n"}[m[1]], name[2:] if plain else name)
    return name if plain else name[:1].lower() + name[1:]


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted conversation: role, text, and where the text lies in ``formatted``.

    A text ends at the first ``</turn>`` without a backslash. Raises ``ValueError`` where the grammar is broken.
    """
    turns, at = [], 0
    while at < len(formatted):
        head = _HEAD.match(formatted, at)
        if not head:
            raise ValueError(f"no turn begins at {at}")
        end = None
        for control in CONTROL.finditer(formatted, head.end()):
            if not control[1]:
                end = control.start()
                if control[2] == "###":
                    raise ValueError(f"a role marker within the turn at {at}")
                break
        if end is None or formatted[end - 1 : end - 1 + len(TURN_END)] != TURN_END or end - 1 < head.end():
            raise ValueError(f"the turn at {at} doesn't end")
        turns.append((_role(head[1]), unescape(formatted[head.end() : end - 1]), head.end(), end - 1))
        at = end - 1 + len(TURN_END)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and where its text lies in it, escaped only as far as the round trip needs."""
    head, body = f"### {_role_name(role)}: ", text
    for _ in range(2):
        formatted = head + body + TURN_END
        try:
            if [t[:2] for t in parse(formatted)] == [(role, text)]:
                return formatted, len(head), len(head) + len(body)
        except ValueError:
            pass
        body = _escape(text)
    raise ValueError(f"a turn of {role!r} can't be formatted")


def format_turns(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``, any others).

    Returns ``conv_id``, ``turn``, ``formatted``, and ``loss_start`` and
    ``loss_end``: the characters of ``formatted`` that bear loss, none but for
    the role ``learn_from``. A conversation is its turns' ``formatted`` in a
    row, by ``turn``. A null text or role is empty; repeated rows are repeated
    turns. Turns are formatted where they are read, so a long conversation
    spreads over many tasks and its rows come in no order.
    """
    kind, turn = (conversations.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in B.slices(whole, "text"):
                roles = batch["role"].to_pylist()
                turns = [render(r, t) for r, t in zip(roles, batch["text"].to_pylist())]
                learns = [r == learn_from for r in roles]
                yield pa.RecordBatch.from_arrays([
                    batch["conv_id"], batch["turn"], pa.array([t[0] for t in turns], pa.string()),
                    pa.array([t[1] if k else 0 for t, k in zip(turns, learns)], pa.int64()),
                    pa.array([t[2] if k else 0 for t, k in zip(turns, learns)], pa.int64()),
                ], names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return conversations.select("conv_id", "turn", empty("role"), empty("text")).mapInArrow(
        run, f"conv_id {kind}, turn {turn}, formatted string, loss_start long, loss_end long"
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads conversations back from ``format_turns``: their turns, and what bears loss, as digests.

    ``turns_sha256`` covers role, line end, text and line end of each turn;
    ``loss_sha256`` the texts under the loss mask without escapes. Turns that
    share a number are ordered by role and text. Turns are parsed where they
    are; only the running digests need a conversation in one task, which
    streams through it however long it is.
    """
    kind, turn = (formatted.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learns = [], []
            texts = batch["formatted"].to_pylist()
            for text, start, end in zip(texts, batch["loss_start"].to_pylist(), batch["loss_end"].to_pylist()):
                [(role, said, _, _)] = parse(text)
                if unescape(text[start:end]) != (said if end > start else ""):
                    raise ValueError(f"the loss mask of a turn of {role!r} doesn't cover its text")
                turns.append((role, said))
                learns.append(end > start)
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"], batch["turn"], pa.array([t[0] for t in turns], pa.string()), pa.array([t[1] for t in turns], pa.string()),
                pa.array(learns, pa.bool_()), pa.array([len(t) for t in texts], pa.int64()),
            ], names=["conv_id", "turn", "role", "text", "learns", "chars"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list | None = None

        def row(c: list) -> list:
            return [c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]]

        def batch_of(rows: list[list], like: pa.DataType) -> pa.RecordBatch:
            types = [like, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        like = None
        for batch in batches:
            done, like = [], batch["conv_id"].type
            for conv, role, said, learns, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "learns", "chars"))):
                if open_ is None or open_[0] != conv:
                    if open_:
                        done.append(row(open_))
                    open_ = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                open_[1] += 1
                open_[2].update(f"{role}\n{said}\n".encode())
                if learns:
                    open_[3] += len(said)
                    open_[4].update(said.encode())
                open_[5] += chars
            if done:
                yield batch_of(done, like)
        if open_:
            yield batch_of([row(open_)], like)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    turns = formatted.mapInArrow(parsed, f"conv_id {kind}, turn {turn}, role string, text string, learns boolean, chars long")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
