"""Format conversations as training windows of a bounded number of tokens.

Running totals of turn tokens choose spans of whole turns.  A window holds the
conversation's system turn, the last turns of the span before as history, and
the turns of its own span.  Only assistant turns of its own span are targets:
the loss mask leaves out everything that an earlier window had already.

Turns are written as ``<s>[INST] ... [/INST]`` for users, ``... </s>`` for
assistants and ``<s>[SYS role] ... [/SYS]`` for all others.  Inside texts and
roles a backslash goes into every string that looks like one of these marks,
and into those that have backslashes there already, so reading back removes
exactly one.

* Turns are ordered by number, null first, then by role and text; repeated
  rows are turns of their own.  Null texts and roles are empty.  Rows without
  a conversation id form one conversation.
* A turn that starts in a span belongs to it whole, so a span exceeds its
  budget by less than one turn, and a long turn is never cut.
* A conversation of any length is spread over tasks by its spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.llm.running_totals import running_totals

SPAN_TOKENS = 2048
HISTORY_TOKENS = 256

_MARKS = r"(/?s>|/?INST\]|/?SYS(?=[ \]]))"
_PLAIN = re.compile(r"([<\[])(\\*)" + _MARKS)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _MARKS)


def escape(text: str) -> str:
    """Make the template's marks inside a text harmless."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def write_turn(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text begins."""
    if role == "user":
        start, end = "<s>[INST] ", " [/INST]"
    elif role == "assistant":
        start, end = "<s> ", " </s>"
    else:
        start, end = f"<s>[SYS {escape(role).replace(']', ']]')}] ", " [/SYS]"
    return start + escape(text) + end, len(start)


def read_turns(formatted: str) -> Iterator[tuple[str, str, int]]:
    """Role, text and where the text begins of every turn of a formatted window."""
    at = 0
    while at < len(formatted):
        if formatted.startswith("<s>[INST] ", at):
            role, begin, close = "user", at + 10, " [/INST]"
        elif formatted.startswith("<s>[SYS ", at):
            end = at + 8
            while formatted[end] != "]" or formatted[end + 1] == "]":
                end += 2 if formatted[end] == "]" else 1
            role = unescape(formatted[at + 8:end].replace("]]", "]"))
            begin, close = end + 2, " [/SYS]"
        else:
            role, begin, close = "assistant", at + 4, " </s>"
        end = formatted.index(close, begin)
        yield role, unescape(formatted[begin:end]), begin
        at = end + len(close)


@F.arrow_udf(T.StructType().add("text", "string").add("repeated", "integer")
             .add("targets", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))))
def write_window(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Join a window's turns and mark the targets, in code points of the formatted text."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for column in parts:
        out = []
        for turns in column.to_pylist():
            text, targets = [], []
            at = 0
            for turn in turns:
                written, begin = write_turn(turn["role"], turn["text"])
                if turn["role"] == "assistant" and turn["own"]:
                    targets.append({"start": at + begin, "end": at + len(written) - len(" </s>")})
                text.append(written)
                at += len(written)
            out.append({"text": "".join(text), "repeated": sum(not t["own"] for t in turns), "targets": targets})
        yield pa.array(out, pa.struct([("text", pa.string()), ("repeated", pa.int32()), ("targets", span)]))


def chat_windows(turns: DataFrame, tokens: Column | None = None, span_tokens: int = SPAN_TOKENS,
                 history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """conv_id, window (from 0), text, repeated (turns seen before) and targets of every window.

    ``turns`` has conv_id, turn, role and text.  ``tokens`` counts a turn's
    tokens; without it, words and punctuation marks are counted.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"),
                         (F.regexp_count("text", F.lit(r"\w+|[^\w\s]")) if tokens is None else tokens).alias("tokens"))
    clean = clean.withColumn("tokens", F.coalesce("tokens", F.lit(0)).cast("long") + 4)
    placed = running_totals(clean, [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text")], "tokens")
    end = F.max(F.col("before") + F.col("tokens"))
    starts = placed.groupBy(F.col("conv_id").alias("_id")).agg(
        F.min("before").alias("_start"), F.min("position").alias("_first"), end.alias("_stop"))
    inside = (placed.join(starts, F.col("conv_id").eqNullSafe(F.col("_id")))
              .withColumn("before", F.col("before") - F.col("_start"))
              .withColumn("window", F.floor(F.col("before") / span_tokens)))
    # A turn is history of the next span when it starts in the last tokens of its own.
    late = F.col("before") + history_tokens >= (F.col("window") + 1) * span_tokens
    system = (F.col("position") == F.col("_first")) & (F.col("role") == "system")
    spans = inside.groupBy(F.col("conv_id").alias("_id2"), F.col("window").alias("_window")).agg(end.alias("_end"))
    same = F.col("conv_id").eqNullSafe(F.col("_id2"))
    own = inside.withColumn("own", F.lit(True))
    # The next span with turns begins where the last turn of this one ends; a long turn leaves spans without any.
    history = (inside.where(late & ~system).join(spans, same & (F.col("window") == F.col("_window")))
               .where(F.col("_end") < F.col("_stop") - F.col("_start"))
               .withColumn("window", F.floor(F.col("_end") / span_tokens)).withColumn("own", F.lit(False)))
    first = (inside.where(system).join(spans.where("_window > 0"), same)
             .withColumn("window", F.col("_window")).withColumn("own", F.lit(False)))
    columns = ["conv_id", "window", F.struct("position", "role", "text", "own").alias("t")]
    held = own.select(*columns).unionAll(history.select(*columns)).unionAll(first.select(*columns))
    return (held.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", "window", write_window("turns").alias("w")).select("conv_id", "window", "w.*"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read windows back, in order, and digest every conversation as it passes."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state = object(), None

    def result(state: list) -> tuple:
        return state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["conv_id"] != current or state is None:
                if state:
                    done.append(result(state))
                current, state = row["conv_id"], [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _ in list(read_turns(row["text"]))[row["repeated"]:]:
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
            for target in row["targets"]:
                text = unescape(row["text"][target["start"]:target["end"]])
                state[3] += len(text)
                state[4].update(text.encode())
            state[5] += len(row["text"])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True) if done else [[]] * 6, kinds, strict=True)], names=names)
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(result(state), kinds, strict=True)], names=names)


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of every conversation hold: turns, their digest, and the text under the loss mask.

    A digest needs a conversation's windows in order, so they pass through one
    task, one at a time.
    """
    kept = windows.select(F.col("conv_id").cast("long").alias("conv_id"), "window", "text", "repeated", "targets")
    return (kept.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
