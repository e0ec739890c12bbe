"""Conversations as training texts: windows of whole turns within a token budget.

A turn is written ``<s>role[INST]text[/INST]</s>``.  Where a text or role holds
one of these control strings, a backslash breaks it up, and backslashes are
doubled, so :func:`read_turns` gives back exactly what was said.

A conversation that exceeds the budget becomes several windows.  Running sums
of the turns' tokens decide where a window ends.  Each later window starts with
the system turn and a few turns of history; their texts are never trained on
again, so each assistant text is a target once.

Turns are sorted by Spark and formatted as they stream past, so a conversation
of any length needs the memory of one window.

Defined results: a null text or role is an empty one; repeated rows are turns of
their own; turns of equal number follow by role and text; a turn above the
budget gets a window for itself; a null ``conv_id`` is one more conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.bpe import SPLIT_PATTERN, read_ranks

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)

WINDOW_SCHEMA = "conv_id bigint, window int, repeated_turns int, tokens bigint, text string, targets array<struct<start:int,end:int>>"
DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for control in CONTROLS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def windows(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple[int, int, str, list[dict]]]:
    """Windows of one conversation's ``(role, text, tokens)``: repeated turns, tokens, text and targets.

    ``history`` is the most turns repeated; of these, as many as leave half of the budget to new ones.
    """
    opening, system, past, fresh, used = [], [], [], [], 0

    def written() -> tuple[int, int, str, list[dict]]:
        out, at, targets = [], 0, []
        for i, (role, said, _) in enumerate([*system, *past, *fresh]):
            head, body = f"<s>{escape(role)}[INST]", escape(said)
            out += [head, body, "[/INST]</s>"]
            if role == "assistant" and i >= len(system) + len(past):
                targets.append({"start": at + len(head), "end": at + len(head) + len(body)})
            at += len(head) + len(body) + len("[/INST]</s>")
        return len(system) + len(past), used, "".join(out), targets

    for number, turn in enumerate(turns):
        if fresh and used + turn[2] > budget:
            yield written()
            # The system turn leads every later window; it is no history as well.
            seen = [*past, *fresh[len(opening) if not system else 0 :]]
            system, past, fresh, used = opening, [], [], sum(t[2] for t in opening)
            for old in reversed(seen[-history:] if history else []):
                if used + old[2] > budget // 2 or used + old[2] + turn[2] > budget:
                    break
                past.insert(0, old)
                used += old[2]
        if number == 0 and turn[0] == "system":
            opening = [turn]
        fresh.append(turn)
        used += turn[2]
    if fresh:
        yield written()


def format_conversations(turns: DataFrame, ranks_path: str, budget: int = 2048, history: int = 4) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` to the windows of :data:`WINDOW_SCHEMA`, each conversation's in order.

    ``targets`` are the character ranges under the loss mask.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        count = tiktoken.Encoding("turns", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={}).encode_ordinary
        rows = ((conv, role or "", said or "") for batch in batches for conv, role, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        out = []
        for conv, own in groupby(rows, key=lambda row: row[0]):
            for number, (repeated, tokens, text, targets) in enumerate(windows(((role, said, len(count(f"<s>{escape(role)}[INST]{escape(said)}[/INST]</s>"))) for _, role, said in own), budget, history)):
                out.append({"conv_id": conv, "window": number, "repeated_turns": repeated, "tokens": tokens, "text": text, "targets": targets})
                if len(out) == 256:
                    yield pa.RecordBatch.from_pylist(out, _ARROW)
                    out = []
        yield pa.RecordBatch.from_pylist(out, _ARROW)

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(formatted, WINDOW_SCHEMA)


_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int32()), ("repeated_turns", pa.int32()), ("tokens", pa.int64()), ("text", pa.string()),
    ("targets", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its windows say: turns without repeats, and the texts under the loss mask, as digests.

    Takes the windows as :func:`format_conversations` leaves them, a conversation's
    together and in order.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for conv, own in groupby(rows, key=lambda row: row["conv_id"]):
            said, loss, turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in own:
                chars += len(row["text"])
                for role, text in read_turns(row["text"])[row["repeated_turns"] :]:
                    said.update(f"{role}\n{text}\n".encode())
                    turns += 1
                for span in row["targets"]:
                    text = unescape(row["text"][span["start"] : span["end"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
            out.append((conv, turns, said.hexdigest(), loss_chars, loss.hexdigest(), chars))
        names = [field.split()[0] for field in DIGEST_SCHEMA.split(", ")]
        types = [pa.string() if field.endswith("string") else pa.int64() for field in DIGEST_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)], names)

    return formatted.mapInArrow(digests, DIGEST_SCHEMA)
