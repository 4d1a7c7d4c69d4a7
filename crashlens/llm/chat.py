"""Rendering conversations as one training text that can be parsed back without loss.

Each turn is written as ``### <role>:`` on its own line, the text, and a closing ``</turn>`` line. A text may itself hold
these control strings. The renderer therefore parses its own output with the same parser that readers use, compares
the turns, and escapes the texts that came back changed, until the round trip is exact. Escaping puts one more
backslash before a control string and parsing takes one away, so any text survives, escaped ones too.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_CONTROL = re.compile(r"(\\*)(### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _role_out(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace(":", "\\:")


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def parse(text: str) -> tuple[list[Turn], list[tuple[int, int]]] | None:
    """The turns of a rendered conversation and where their texts stand in it; None if it is malformed.

    A closing mark counts unless a backslash stands before it.
    """
    turns, spans, at = [], [], 0
    while at < len(text):
        if not text.startswith(OPEN, at):
            return None
        head = at + len(OPEN)
        while head < len(text) and text[head] not in ":\n":
            head += 2 if text[head] == "\\" else 1
        if not text.startswith(":\n", head):
            return None
        start = head + 2
        end = text.find(CLOSE, start)
        while end > start and text[end - 1] == "\\":
            end = text.find(CLOSE, end + 1)
        if end <= start or text[end - 1] != "\n" or not text.startswith("\n", end + len(CLOSE)):
            return None
        turns.append((_role_in(text[at + len(OPEN):head]), unescape(text[start:end - 1])))
        spans.append((start, end - 1))
        at = end + len(CLOSE) + 1
    return turns, spans


def render(turns: list[Turn]) -> str:
    """The conversation as text; texts are escaped only where the parser would otherwise read something else."""
    parts = []
    for turn in turns:
        part = _written(turn, turn[1])
        back = parse(part)
        if back is None or back[0] != [turn]:
            part = _written(turn, escape(turn[1]))
        parts.append(part)
    whole = "".join(parts)
    if (back := parse(whole)) is None or back[0] != turns:
        raise ValueError("the conversation doesn't read back as it was written")
    return whole


def _written(turn: Turn, text: str) -> str:
    return f"{OPEN}{_role_out(turn[0])}:\n{text}\n{CLOSE}\n"


def _render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    rows = []
    for turns in zip(roles, texts):
        whole = render(list(zip(*turns)))
        loss = [span for (role, _), span in zip(*parse(whole)) if role == "assistant"]
        rows.append((whole, [a for a, _ in loss], [b for _, b in loss]))
    return pd.DataFrame(rows, columns=["formatted", "starts", "ends"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row (conv_id, formatted, loss_starts, loss_ends) per conversation of ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, nulls first; equal numbers by role and text. Null roles and texts count as
    empty, and rows without an id form one conversation. The loss mask covers each assistant text: its start and end
    within ``formatted``, in characters. Other columns are ignored.
    """
    rendered = F.pandas_udf(_render, "formatted string, starts array<int>, ends array<int>")
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    out = whole.select("conv_id", rendered("turns.role", "turns.text").alias("out"))
    return out.select("conv_id", "out.formatted", F.col("out.starts").alias("loss_starts"), F.col("out.ends").alias("loss_ends"))


def _read(formatted: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, *spans in zip(formatted, starts, ends):
        turns, _ = parse(text)
        loss = "".join(unescape(text[a:b]) for a, b in zip(*spans))
        said = "".join(f"{role}\n{words}\n" for role, words in turns)
        rows.append((len(turns), _sha256(said), len(loss), _sha256(loss), len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader gets from :func:`format_conversations`: counts and digests of the turns and of the text under the loss mask."""
    found = F.pandas_udf(
        _read, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return formatted.select("conv_id", found("formatted", "loss_starts", "loss_ends").alias("out")).select("conv_id", "out.*")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
