"""Conversations as training examples, one for each reply of the assistant.

An example is the conversation up to and including a reply; only the reply is
trained on. Turns are framed as ``<|im_start|>role``, a line end, the text and
``<|im_end|>``. Every ``<|`` inside a text becomes ``<||``, so a text can never end its
turn or open another, and reading turns it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"
LINE_END = "<|nl|>"  # in a role's name, which stands on one line


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def reply_examples(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_chars`` of every example.

    The loss covers ``loss_chars`` characters of ``text`` from ``loss_start`` (from 0):
    the reply without its frame. Turns after the last reply, or of a conversation
    without one, are kept in a last example without loss (``loss_start`` null). Rows are
    ordered by turn, then role and text; repeated rows stay; a null role or text is empty; null
    turns come first. An example's ``text`` is cut from the conversation only where it is used.
    """
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(value(role)), F.lit("\n"), F.lit(LINE_END)), F.lit("\n"))
    turns = conversations.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), value(role).alias("role"), value(text).alias("text"), head.alias("head"), escape(value(text)).alias("body")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.concat(F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")).alias("conversation"),
        F.transform("turns", lambda t: F.struct((t["role"] == ASSISTANT).alias("reply"), F.length(t["head"]).alias("head"), F.length(t["body"]).alias("body"))).alias("sizes"))
    start = F.struct(F.lit(0).alias("stop"), F.lit(False).alias("reply"),
                     F.array().cast("array<struct<loss_start: int, loss_chars: int, stop: int>>").alias("found"))

    def add(s: Column, t: Column) -> Column:
        loss_start = s["stop"] + t["head"]
        stop = loss_start + t["body"] + len(END)
        example = F.struct(loss_start.alias("loss_start"), t["body"].alias("loss_chars"), stop.alias("stop"))
        return F.struct(stop.alias("stop"), t["reply"].alias("reply"), F.when(t["reply"], F.array_append(s["found"], example)).otherwise(s["found"]).alias("found"))

    rest = lambda s: F.struct(F.lit(None).cast("int").alias("loss_start"), F.lit(0).alias("loss_chars"), s["stop"].alias("stop"))
    examples = F.aggregate("sizes", start, add, lambda s: F.when(s["reply"], s["found"]).otherwise(F.array_append(s["found"], rest(s))))
    return (whole.select("conv_id", "conversation", F.posexplode(examples).alias("example", "e"))
            .select("conv_id", "example", F.substring("conversation", F.lit(1), F.col("e.stop")).alias("text"), "e.loss_start", "e.loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of an example."""
    def parse(framed: Column) -> Column:
        cut = F.locate("\n", framed)
        return F.struct(unescape(F.replace(F.substring(framed, F.lit(1), cut - 1), F.lit(LINE_END), F.lit("\n"))).alias("role"),
                        unescape(F.substring(framed, cut + 1, F.length(framed) - cut - len(END))).alias("text"))

    return F.transform(F.filter(F.split(text, r"<\|im_start\|>", -1), lambda framed: framed != ""), parse)
