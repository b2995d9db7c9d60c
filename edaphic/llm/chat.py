"""Chat formatting that is checked by reading it back.

A conversation becomes one text, with control strings around its turns. A deterministic parser of that
grammar reads each turn back; a message that contains control strings itself comes back changed, and is
then escaped until it comes back as it was. The finished text is parsed once more and must give the source
turns. The loss mask, the spans that a model should learn to write, is taken from that parse.

Turns are ordered by number, equal numbers by role and text, null numbers first. A null text is empty,
and a null role is the empty role. Repeated rows are repeated turns, and rows with a null conversation id
form one conversation. Columns other than the four named are not read; an empty table gives no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN = "<s>"
LEARNED = "assistant"
#: What stands before and after the text of a turn. Roles without an entry are named in the text.
AROUND = {"user": ("[INST] ", " [/INST]"), LEARNED: (" ", "</s>")}
NAME, NAMED, NAMED_END = "[ROLE=", "=ROLE]", "[/ROLE]"
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", NAME, NAMED, NAMED_END)
#: A control string, or one with backslashes after its first character, as escaping leaves it.
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))


def escape(text: str) -> str:
    """Puts one more backslash after the first character of each control string."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Takes one backslash from each escaped control string."""
    return _CONTROL.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


@dataclass(frozen=True)
class Turn:
    """A parsed turn; its text stands from ``start`` to ``end``, there perhaps escaped."""

    role: str
    text: str
    start: int
    end: int


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation; ValueError where it doesn't follow the grammar."""
    turns, at = [], len(BEGIN)
    if not formatted.startswith(BEGIN):
        raise ValueError("a conversation starts with " + BEGIN)
    while at < len(formatted):
        role = next((r for r, (before, _) in AROUND.items() if formatted.startswith(before, at)), None)
        if role is not None:
            start, closing = at + len(AROUND[role][0]), AROUND[role][1]
        elif formatted.startswith(NAME, at):
            name_end = formatted.index(NAMED, at + len(NAME))
            role = unescape(formatted[at + len(NAME):name_end])
            start, closing = name_end + len(NAMED), NAMED_END
        else:
            raise ValueError(f"no turn starts at {at}")
        end = formatted.index(closing, start)
        turns.append(Turn(role, unescape(formatted[start:end]), start, end))
        at = end + len(closing)
    return turns


def _render_turn(role: str, text: str) -> str:
    before, after = AROUND.get(role, (NAME + escape(role) + NAMED, NAMED_END))
    return before + text + after


def _survives(role: str, text: str, written: str) -> bool:
    try:
        return [(t.role, t.text) for t in parse(BEGIN + _render_turn(role, written))] == [(role, text)]
    except ValueError:
        return False


def render(turns: list[tuple[str, str]]) -> str:
    """The conversation as one text from which ``parse`` gives the same turns."""
    parts = [BEGIN]
    for role, text in turns:
        written = text
        while not _survives(role, text, written):
            if len(written) > 2 * len(text) + 2:
                raise ValueError(f"a turn can't be written so that it is read back: {text[:80]!r}")
            written = escape(written)
        parts.append(_render_turn(role, written))
    formatted = "".join(parts)
    if [(t.role, t.text) for t in parse(formatted)] != turns:
        raise ValueError("the conversation isn't read back as it was")
    return formatted


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: the id column, ``formatted`` string and ``loss_spans``, the start and end
    in ``formatted`` of what is to be learned."""

    def run(batches):
        for batch in batches:
            found = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            spans = [[{"start": t.start, "end": t.end} for t in parse(f) if t.role == LEARNED] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(
                spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "formatted", "loss_spans"])

    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = grouped.schema["id"].dataType.simpleString()
    return grouped.mapInArrow(
        run, f"id {kind}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
    ).withColumnRenamed("id", id_col)


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds ``turns``, the role and text of each turn, and ``learned``, the text under the loss mask, both
    read from ``formatted`` and ``loss_spans``."""

    @F.udf("struct<turns:array<struct<role:string,text:string>>,learned:string>", useArrow=True)
    def read(text, spans):
        return ([(t.role, t.text) for t in parse(text)],
                "".join(unescape(text[s["start"]:s["end"]]) for s in spans))

    return formatted.withColumn("_read", read("formatted", "loss_spans")).select(*formatted.columns, "_read.*")


def turn_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of the turns and of the learned text, read back from the formatted text."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(formatted).select(
        id_col, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
