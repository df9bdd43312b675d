"""Chat transcripts from event logs.

A chat service logs what happens to its messages: text that is streamed in parts,
messages that are edited, answers that are generated again. The log of each message is
folded into its final text, and the messages of a conversation are rendered with a
template whose markers can't be forged by a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Only texts in this role are learnt.
LEARNT = "assistant"


def escaped(text: Column) -> Column:
    """Text in which neither marker can occur: a backslash goes before each backslash and inside each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that are left at the end of a log.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation), ``seq`` (the order of
    events), ``role``, ``kind`` and ``text``. A ``delta`` adds its text to the message, an ``edit``
    replaces all before it, and a ``regenerate`` throws away all before it. Null texts count as
    empty, unknown kinds as ``delta``; events of equal ``seq`` are taken by kind and text. The
    role is that of the last event, empty if null. Returns ``conv_id``, ``message``, ``role``, ``text``.
    """
    entry = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(entry)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(0))
    last = F.greatest(F.array_max(resets), F.lit(1))
    kept = F.filter(F.slice("log", last, F.size("log")), lambda e: e["kind"] != "regenerate")
    return logs.select(
        "conv_id", "message", F.element_at("log", -1)["role"].alias("role"),
        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"),
    )


def rendered(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    The spans (``start`` from 0 and ``length``, in characters) cover the texts of the
    assistant in order, without markers.
    """
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    parts = messages.select(
        "conv_id", "message", "role", head.alias("head"), escaped(F.col("text")).alias("body")
    ).withColumn("part", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("part")).over(before), F.lit(0)) + F.length("head")
    placed = parts.withColumn("span", F.when(F.col("role") == LEARNT, F.struct(start.alias("start"), F.length("body").alias("length"))))
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "part", "span"))).alias("turns"))
    return turns.select(
        "conv_id", F.array_join("turns.part", "").alias("formatted"),
        F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    head = r"(?s)^<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*)$"
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescaped(F.regexp_extract(p, head, 1)).alias("role"), unescaped(F.regexp_extract(p, head, 2)).alias("text")
        ),
    )


def read_learnt(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask of a rendered conversation."""
    return F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int"))))


def chat_transcripts(events: DataFrame) -> DataFrame:
    """Render every conversation of a log of events; see :func:`final_messages` and :func:`rendered`.

    Other columns are ignored, and an empty log gives an empty result.
    """
    return rendered(final_messages(events))


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Sizes and digests of what can be read back from rendered conversations."""
    read = transcripts.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learnt(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
