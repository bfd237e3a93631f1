"""Chat conversations as training text, with a mask of what the model learns to say.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>``
and a line break. Text may hold these control strings itself, so every turn is
read back with the parser below and compared with its source; where that
fails, its text is escaped until both are the same.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
#: The role whose text is learnt.
LEARNT = "assistant"

# Escaping adds a backslash inside each "<|", "<\|", "<\\|" ..., and writes a line break of a role as "<\n|".
_ESCAPE, _UNESCAPE = re.compile(r"<(\\*)(n?)\|"), re.compile(r"<\\(\\*)(n?)\|")
_BREAK, _ESCAPED_BREAK = "\n", "<n|"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"<\\\1\2|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1\2|", text)


def write_turn(role: str, text: str) -> str:
    """The turn as it stands in the training text; parse_turns gives back the same role and text."""
    written = f"{START}{role}\n{text}{END}\n"
    if parse_turns(written) != [(role, text)]:
        written = f"{START}{escape(role).replace(_BREAK, _ESCAPED_BREAK)}\n{escape(text)}{END}\n"
        if parse_turns(written) != [(role, text)]:
            raise ValueError(f"turn can't be written reversibly: {role[:50]!r}")
    return written


def parse_turns(written: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a training text, or None if it isn't one."""
    turns, at = [], 0
    while at < len(written):
        turn = TURN.match(written, at)
        if not turn or any(control in part for control in (START, END) for part in turn.groups()):
            return None
        turns.append((unescape(turn[1].replace(_ESCAPED_BREAK, _BREAK)), unescape(turn[2])))
        at = turn.end()
    return turns


def _write(roles: pa.Array, texts: pa.Array) -> pa.Array:
    return pa.array(map(write_turn, roles.to_pylist(), texts.to_pylist()), pa.string())


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) with ``formatted``, the turn as training text, and ``learnt``.

    The training text of a conversation is that of its turns, in order. Null
    roles and texts count as empty.
    """
    written = F.arrow_udf(_write, "string")(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return conversations.withColumn("formatted", written).withColumn("learnt", F.coalesce(F.col("role") == LEARNT, F.lit(False)))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a partition sorted by conversation and turn. Only running digests are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conversation, state = None, None

    def row() -> pa.RecordBatch:
        n, turns, chars, loss, formatted = state
        return pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), *(pa.array([x]) for x in (n, turns.hexdigest(), chars, loss.hexdigest(), formatted))], names)

    for batch in batches:
        for conv_id, written in zip(batch["conv_id"].to_pylist(), batch["formatted"].to_pylist()):
            if state is None or conv_id != conversation:
                if state is not None:
                    yield row()
                conversation, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse_turns(written):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if role == LEARNT:
                    state[2] += len(text)
                    state[3].update(text.encode())
            state[4] += len(written)
    if state is not None:
        yield row()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its training text: turns, digests of turns and learnt text, and lengths.

    Turns that share a number are ordered by role and text. Rows without a
    conv_id form one conversation; an empty table gives no row.
    """
    ordered = (format_turns(conversations).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "formatted"))
    return ordered.mapInArrow(_summaries, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
