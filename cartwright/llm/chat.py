r"""Conversations as one text per conversation, in a grammar that gives the turns back.

A turn is ``### Assistant: ``, its text and ``</turn>`` with a line feed.  A parser
reads the rendered turn again; if it does not recover exactly the role and text it
came from, the control strings inside the text are escaped: a backslash goes before
each, and backslashes already there, or at the end of the text, are doubled.
What the model learns from is marked by spans over the assistant's texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.session import work_folder

BEGIN, END = "### ", "</turn>"
CONTROL = re.compile(r"(\\*)(### |</turn>)")
CONTROL_OR_END = re.compile(r"(\\*)(### |</turn>|\Z)")
NAMES = {"system": "System", "user": "User", "assistant": "Assistant"}
ROLES = {name: role for role, name in NAMES.items()}
ROW_CHARS = 500_000


def escape(text: str) -> str:
    return CONTROL_OR_END.sub(lambda m: 2 * m[1] + ("\\" if m[2] else "") + m[2], text)


def unescape(text: str) -> str:
    return CONTROL_OR_END.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def role_name(role: str | None) -> str:
    """The name of a role in a header; unusual roles are quoted so that none is lost."""
    return "-" if role is None else NAMES.get(role) or "=" + quote(role, safe="")


def parse_turns(text: str) -> Iterator[tuple[str | None, str, int, int]]:
    """Role, text and the span of the text as rendered, for each turn; ValueError if it is not a row of turns."""
    at = 0
    while at < len(text):
        body = text.find(": ", at) + 2
        if not text.startswith(BEGIN, at) or body == 1:
            raise ValueError(f"no turn at {at}")
        name = text[at + len(BEGIN):body - 2]
        role = None if name == "-" else ROLES.get(name) or unquote(name[1:])
        control = next((m for m in CONTROL.finditer(text, body) if len(m[1]) % 2 == 0), None)
        if control is None or control[2] != END or text[control.end():control.end() + 1] != "\n":
            raise ValueError(f"the turn at {at} has no end")
        end = control.start(2)
        yield role, unescape(text[body:end]), body, end
        at = control.end() + 1


def reads_back(turn: str, role: str | None, text: str) -> bool:
    try:
        return [found[:2] for found in parse_turns(turn)] == [(role, text)]
    except ValueError:
        return False


def render_turn(role: str | None, text: str) -> str:
    """One turn that :func:`parse_turns` reads back as it was.

    The text is written plainly, then escaped, until the parser recovers it; ValueError if it never does."""
    for body in (text, escape(text)):
        turn = f"{BEGIN}{role_name(role)}: {body}{END}\n"
        if reads_back(turn, role, text):
            return turn
    raise ValueError(f"a turn of {role!r} doesn't read back: {text[:100]!r}")


def write_conversations(turns: DataFrame, path: str) -> None:
    """Render ``turns`` (conv_id, turn, role, text) to Parquet rows of whole turns at ``path``.

    Columns: conv_id, number (of the row in its conversation), text and loss
    (spans of the assistant's texts in it).  A long conversation takes several
    rows, so none is held in memory whole.  Null texts are empty; null ids and
    turns come first; turns that repeat are all kept.  Other columns are ignored.
    """
    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, number, parts, loss, size = "", 0, [], [], 0

        def row() -> pd.DataFrame:
            return pd.DataFrame({"conv_id": [conversation or None], "number": number, "text": "".join(parts), "loss": [loss]})

        for frame in frames:
            for conv, role, text in zip(frame["conv_id"].fillna(""), frame["role"], frame["text"].fillna("")):
                if parts and (conv != conversation or size > ROW_CHARS):
                    yield row()
                    number, parts, loss, size = number + 1, [], [], 0
                if conv != conversation:
                    conversation, number = conv, 0
                turn = render_turn(None if pd.isna(role) else role, text)
                if role == "assistant":
                    begin = size + len(BEGIN) + len(NAMES[role]) + 2
                    loss.append({"begin": begin, "end": size + len(turn) - len(END) - 1})
                parts.append(turn)
                size += len(turn)
        if parts:
            yield row()

    own = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", "role", "text")
    (own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
     .mapInPandas(render, "conv_id string, number long, text string, loss array<struct<begin:long,end:long>>")
     .write.parquet(path))


def conversation_digests(spark: SparkSession, path: str) -> DataFrame:
    """Parse the conversations at ``path`` again and sum each one up.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for every turn), loss_chars and loss_sha256 (of the text under the loss
    spans, unescaped) and formatted_chars.  A null role counts as an empty one.
    """
    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, found = None, None
        for frame in frames:
            for row in frame.itertuples():
                conv = row.conv_id or None
                if found is None or conv != conversation:
                    if found:
                        yield summary(conversation, found)
                    conversation, found = conv, [0, sha256(), 0, sha256(), 0]
                for role, text, _, _ in parse_turns(row.text):
                    found[0] += 1
                    found[1].update(f"{role or ''}\n{text}\n".encode())
                for span in row.loss:
                    learned = unescape(row.text[span["begin"]:span["end"]])
                    found[2] += len(learned)
                    found[3].update(learned.encode())
                found[4] += len(row.text)
        if found:
            yield summary(conversation, found)

    def summary(conversation: str | None, found: list) -> pd.DataFrame:
        values = [x if isinstance(x, int) else x.hexdigest() for x in found]
        return pd.DataFrame([[conversation, *values]], columns=[
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    rows = spark.read.parquet(path).repartition("conv_id").sortWithinPartitions("conv_id", "number")
    return rows.mapInPandas(digests, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long").withColumn(
        "conv_id", F.col("conv_id").cast("long"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render ``turns``, read the result back and return the digest of every conversation."""
    path = f"{work_folder(turns.sparkSession, 'conversations')}/formatted"
    write_conversations(turns, path)
    return conversation_digests(turns.sparkSession, path)
