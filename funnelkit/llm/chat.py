"""Chat formatting by prefix-target expansion: every assistant turn becomes an example of its own.

An example holds all turns before the reply and the reply, of which only the reply's text is trained on. A turn is
written as ``<|role|>text<|end|>``. In roles and texts a backslash goes before ``|`` and before itself (in roles also
before ``>``), so no text can imitate a mark and the original text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per reply: conversation, ``example`` number, ``text``, and where the trained part starts and how long it is.

    Turns are ordered by number, then role and text; repeated rows are kept. Null roles and texts are empty. If turns
    follow the last reply, or there is none, a last row with nothing to train on holds the whole conversation. ``whole``
    marks the row that holds all turns. Other columns of ``turns`` are not used.
    """
    part = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(conversation).alias("_key")).agg(F.array_sort(F.collect_list(part)).alias("turns"))
    head = lambda t: F.concat(F.lit("<|"), F.replace(escape(t["role"]), F.lit(">"), F.lit("\\>")), F.lit("|>"))
    talks = talks.select(
        "_key", F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END))).alias("written"),
        F.transform("turns", lambda t: F.struct((t["role"] == trained_role).alias("reply"), F.length(escape(t["text"])).alias("size"))).alias("sizes"),
    )
    last = F.size("written")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.get("sizes", i - 1)["reply"] | (i == last))
    # Only the numbers are exploded, so one row at a time holds an example's text.
    rows = talks.select("_key", "written", "sizes", F.posexplode(ends).alias("example", "end"))
    here = F.get("sizes", F.col("end") - 1)
    size = F.when(here["reply"], here["size"]).otherwise(0)
    joined = F.array_join(F.slice("written", F.lit(1), F.col("end")), "")
    rows = rows.select("_key", "example", joined.alias("text"), size.alias("loss_length"), (F.col("end") == last).alias("whole"), here["reply"].alias("trained"))
    return rows.select(F.col("_key").alias(conversation), "example", "text",
                       (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length", "trained", "whole")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of structs ``role`` and ``text``."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda p: p != "")
    name = lambda p: F.substring_index(p, "|>", 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substr(name(p), F.lit(3))).alias("role"), unescape(F.substr(p, F.length(name(p)) + 3)).alias("text")))
