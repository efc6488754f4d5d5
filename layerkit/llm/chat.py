"""Format chat conversations as training text that can be read back exactly.

The grammar of a turn is ``### role: text </turn>`` and a line feed. Each turn
is rendered, parsed again and compared with its source; where content looks
like markup the comparison fails and the turn is rendered with that content
escaped: a backslash before ``### `` or ``</turn>`` makes it ordinary text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?) </turn>\n", re.DOTALL)
# A run of backslashes is read from its start only, so a long one takes no longer than its length.
_MARK = re.compile(r"(?<!\\)(\\*+)(### |</turn>)")
_BARE_MARK = re.compile(r"(?<!\\)(?:### |</turn>)")
_ROLE_SPECIAL = re.compile(r"([\\:])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

TRAINED_ROLE = "assistant"


def _unescape(text: str) -> str:
    return _MARK.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text; raises ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(text):
        m = _TURN.match(text, at)
        if m is None or _BARE_MARK.search(m[2]):
            raise ValueError(f"no turn at character {at}")
        turns.append((_ESCAPED.sub(r"\1", m[1]), _unescape(m[2])))
        at = m.end()
    return turns


def _parses_to(rendered: str, role: str, text: str) -> bool:
    try:
        return parse_turns(rendered) == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text starts and ends."""
    name, body = role, text
    for attempt in ("as it is", "escaped"):
        if attempt == "escaped":
            name = _ROLE_SPECIAL.sub(r"\\\1", role)
            body = _MARK.sub(lambda m: m[1] * 2 + "\\" + m[2], text)
        rendered = f"### {name}: {body} </turn>\n"
        if _parses_to(rendered, role, text):
            return rendered, len(name) + 6, len(name) + 6 + len(body)
    raise ValueError(f"turn of role {role!r} cannot be formatted reversibly")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, turns, roles, texts = (batch.column(c) for c in ("_id", "_turn", "_role", "_text"))
        done = [format_turn(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist())]
        trained = [r == TRAINED_ROLE for r in roles.to_pylist()]
        yield pa.RecordBatch.from_arrays([
            ids, turns, pa.array([d[0] for d in done], pa.string()),
            pa.array([d[1] if t else None for d, t in zip(done, trained)], pa.int64()),
            pa.array([d[2] if t else None for d, t in zip(done, trained)], pa.int64()),
        ], ["_id", "_turn", "formatted", "loss_start", "loss_end"])


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Each turn as training text: (``id_col``, ``turn_col``, formatted, loss_start, loss_end).

    A conversation's text is its ``formatted`` values in the order of turns;
    equal turn numbers are ordered by their text, null ones come first. The loss
    mask covers characters loss_start to loss_end of assistant turns and is
    null for others. Null roles and texts are empty. Every row, repeated ones
    too, is a turn of its own.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("_id"), F.col(turn_col).cast("long").alias("_turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("_role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return rows.mapInArrow(_format, "_id long, _turn long, formatted string, loss_start long, loss_end long") \
        .withColumnsRenamed({"_id": id_col, "_turn": turn_col})


class _Reader:
    """Recovers one conversation from its formatted text, a piece at a time."""

    def __init__(self, conversation):
        self.id, self.n, self.chars, self.loss_chars = conversation, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in parse_turns(formatted):
            self.n += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        self.chars += len(formatted)
        if start is not None:
            trained = _unescape(formatted[start:end])
            self.loss_chars += len(trained)
            self.loss.update(trained.encode())

    def row(self) -> dict:
        return {"_id": self.id, "n_turns": self.n, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


_DIGESTS = pa.schema([("_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = None
    for batch in batches:
        done = []
        for at, *turn in zip(*(batch.column(c).to_pylist() for c in ("_id", "formatted", "loss_start", "loss_end"))):
            if reader is None or reader.id != at:
                done += [reader.row()] if reader else []
                reader = _Reader(at)
            reader.add(*turn)
        if done:
            yield pa.RecordBatch.from_pylist(done, _DIGESTS)
    if reader:
        yield pa.RecordBatch.from_pylist([reader.row()], _DIGESTS)


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Returns a row per conversation: ``id_col``, n_turns, turns_sha256 (of role,
    line feed, text, line feed for each turn), loss_chars and loss_sha256 (of
    the text under the loss mask), formatted_chars. Turns stream through their
    task in order, so a conversation of any length needs the memory of one turn.
    """
    rows = formatted.select(F.col(id_col).alias("_id"), F.col(turn_col).alias("_turn"), "formatted", "loss_start", "loss_end")
    return (rows.repartition("_id").sortWithinPartitions("_id", "_turn", "formatted")
            .mapInArrow(_read, "_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                               "formatted_chars long").withColumnRenamed("_id", id_col))
