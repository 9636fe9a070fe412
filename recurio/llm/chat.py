"""Conversations rebuilt from their event logs, and their rendering as training texts.

An event names its conversation, its place in the log (``seq``) and the message it is
about.  A message is folded from its events in that order:

* ``delta`` adds text to the message (streamed replies arrive as many of these);
* ``edit`` replaces what the message says;
* ``regeneration`` empties the message, and drops every message that had begun after it.

All of it is built-in Spark expressions.  The log is shuffled once, by conversation, and
both the fold and the rendering use that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` with a mark in every ``<|``, so that it holds no control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of every conversation: ``conv_id``, ``place``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``; other
    columns are ignored.  A NULL role or text counts as empty, and an unknown or NULL kind
    as ``delta``.  Events with equal ``seq`` in one conversation are taken in the order of
    their other columns, so a result never depends on the order of rows.  ``place`` is the
    ``seq`` of the message's first event, whose role the message has.
    """
    own = events.select("conv_id", "message", F.struct(
        "seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("event")).repartition("conv_id")
    log = F.sort_array("log")
    # Only what follows the last edit or regeneration counts, which keeps long streams linear.
    last = F.array_max(F.transform("log", lambda e, i: F.when(e.kind.isin("edit", "regeneration"), i)))
    live = F.slice("log", F.coalesce(last, F.lit(0)) + 1, F.size("log"))
    messages = (own.groupBy("conv_id", "message").agg(F.collect_list("event").alias("log"))
                .withColumn("log", log)
                .select("conv_id", "message", F.col("log")[0].seq.alias("place"), F.col("log")[0].role.alias("role"),
                        F.array_join(F.transform(F.filter(live, lambda e: e.kind != "regeneration"), lambda e: e.text),
                                     "").alias("text"),
                        F.array_max(F.transform("log", lambda e: F.when(e.kind == "regeneration", e.seq))).alias("renewed")))
    earlier = (Window.partitionBy("conv_id").orderBy("place", "message")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (messages.withColumn("renewed", F.max("renewed").over(earlier))
            .where("renewed IS NULL OR place > renewed").select("conv_id", "place", "message", "role", "text"))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted``, ``loss_spans``.

    A turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break;
    :func:`escape` keeps control strings in roles and texts from being taken for marks, and a line
    break in a role becomes a space.  ``loss_spans`` are the parts to learn from, the
    texts of assistant turns, as structs of ``start`` (in characters, from 0) and ``length``.
    """
    role = F.translate(escape(F.col("role")), "\n", " ")
    so_far = Window.partitionBy("conv_id").orderBy("place", "message")
    turns = (messages.withColumn("head", F.concat(F.lit(START), role, F.lit("\n")))
             .withColumn("body", escape(F.col("text")))
             .withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
             .withColumn("end", F.sum(F.length("turn").cast("long")).over(so_far))
             .withColumn("start", F.col("end") - F.length("turn") + F.length("head")))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    return (turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("place", "message", "turn"))).alias("turns"),
                 F.sort_array(F.collect_list(span)).alias("loss_spans"))
            .select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and loss texts from rendered conversations: ``conv_id``, ``turns``, ``loss_text``, ``formatted``.

    ``turns`` is an array of structs of ``role`` and ``text``; ``loss_text`` is the text under
    ``loss_spans``, as it was before escaping.
    """
    marked = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda t, i: i > 0)
    turn = lambda t: F.struct(
        unescape(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t) - F.instr(t, "\n") - len(END) - 1)).alias("text"))
    loss = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s.start + 1).cast("int"), s.length.cast("int"))))
    return formatted.select("conv_id", F.transform(marked, turn).alias("turns"),
                            F.array_join(loss, "").alias("loss_text"), "formatted")
