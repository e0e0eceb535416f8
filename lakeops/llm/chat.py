"""Rebuild conversations from their event logs and render them for training.

A log holds one row per event: ``conv_id``, ``message`` (its place in the conversation), ``sequence``,
``kind``, ``role`` and ``text``. The kinds are

* ``delta``: more text at the end of the message, as streamed replies arrive,
* ``edit``: the event's text replaces the message,
* ``regenerate``: what was written so far is thrown away and the message starts again.

Logs are partitioned by conversation, sorted by sequence and folded message by message, so a task
holds one message at a time however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# Strings that a tokenizer or a template may read as control tokens. Inside a text, each gets one more
# backslash after its first character, which rendering back takes away again.
ESCAPE = (r"(<)(\\*+)(\|[A-Za-z0-9_-]++\|>|/?s>|</?[A-Z]++>>)", r"(\[)(\\*+)(/?[A-Z_]++\])")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def rebuild_messages(events: DataFrame) -> DataFrame:
    """Fold the events into final messages: conv_id, message, role and text.

    The role is that of the message's last event that names one; NULL roles and texts count as empty, and
    a NULL kind as a delta. An event that was delivered twice counts once. Messages are in order within the
    result's partitions.
    """
    columns = ["conv_id", "message", "sequence", "kind", "role", "text"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, role, parts, types = None, None, "", [], []
        for batch in batches:
            types = [batch.schema.field(0).type, batch.schema.field(1).type, pa.string(), pa.string()]
            done = []
            for row in _rows(batch):
                if row[:2] != current:
                    if current is not None:
                        done.append((*current, role, "".join(parts)))
                    current, last, role, parts = row[:2], None, "", []
                if row == last:
                    continue
                last = row
                _, _, _, kind, said_by, text = row
                if kind in ("edit", "regenerate"):
                    parts = []
                role = said_by or role
                parts.append(text)
            yield _batch(done, ["conv_id", "message", "role", "text"], types)
        if current is not None:
            yield _batch([(*current, role, "".join(parts))], ["conv_id", "message", "role", "text"], types)

    kinds = {f.name: f.dataType.simpleString() for f in events.schema}
    filled = events.select("conv_id", "message", "sequence", *(
        F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns[3:]))
    # By ranges, so that a very long conversation is spread over tasks without cutting a message.
    ordered = filled.repartitionByRange("conv_id", "message").sortWithinPartitions(*columns)
    return ordered.mapInArrow(fold, f"conv_id {kinds['conv_id']}, message {kinds['message']}, role string, text string")


def _escaped(text: Column) -> Column:
    for pattern in ESCAPE:
        text = F.regexp_replace(text, pattern, r"$1\\$2$3")
    return text


def _unescaped(text: Column) -> Column:
    for pattern in ESCAPE:
        text = F.regexp_replace(text, pattern.replace(r"(\\*+)", r"\\(\\*+)"), "$1$2$3")
    return text


def render(messages: DataFrame) -> DataFrame:
    """Render each message: conv_id, message, formatted, and the span of code points to train on.

    A conversation's text is its rows' ``formatted`` one after another. ``loss_start`` and ``loss_end`` (exclusive)
    count within the row and hold the replies' own text, without markers; both are 0 for other roles.
    """
    role = F.regexp_replace(F.regexp_replace(_escaped(F.col("role")), r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = _escaped(F.col("text"))
    trained = F.col("role") == TRAINED_ROLE
    return messages.select(
        "conv_id", "message", F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
        F.when(trained, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(head) + F.length(body)).otherwise(0).alias("loss_end"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The messages that rendered rows hold: role, text, and ``loss``, the text under the loss mask."""
    shape = r"(?s)\A<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n\z"
    role = F.regexp_extract("formatted", shape, 1)
    role = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*+)\\n", "$1\n"), r"\\\\", r"\\")
    return formatted.withColumn("role", _unescaped(role)).withColumn(
        "text", _unescaped(F.regexp_extract("formatted", shape, 2))).withColumn(
        "loss", _unescaped(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Rebuild and render the conversations, read them back and digest each one's turns and trained text.

    A digest needs a conversation's messages in order; they stream through one task and are not held.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, turns, loss, counts, types = None, None, None, [0, 0, 0], []

        def closed() -> tuple:
            return conv_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            done = []
            for conv, role, text, trained, length in _rows(batch):
                if turns is None or conv != conv_id:
                    if turns is not None:
                        done.append(closed())
                    conv_id, turns, loss, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + length]
            yield _batch(done, names, types)
        if turns is not None:
            yield _batch([closed()], names, types)

    back = read_back(render(rebuild_messages(events)))
    kind = dict(events.dtypes)["conv_id"]
    ordered = back.repartition("conv_id").sortWithinPartitions("conv_id", "message").select(
        "conv_id", "role", "text", "loss", F.length("formatted").alias("length"))
    return ordered.mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
