"""Conversations as training text, checked by a round trip.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break.  A deterministic parser reads each written
turn back.  Inside a turn it accepts no control string, neither its own nor
those that other tokenizers give a meaning (``</s>``, ``[INST]``,
``<|endoftext|>`` and the like).  Where role and text don't come back as they
were, the turn is written anew with its contents escaped.  Escaping puts a
backslash behind the first character of a control string; the parser takes one
away, so texts that hold escaped control strings survive too.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of a control string.
CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|\w+\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and
    ``text``, each NULL where it breaks the grammar."""
    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(role) + 2)
        return F.struct(
            F.when(role.startswith(START), F.try_url_decode(F.substr(role, F.lit(len(START) + 1)))).alias("role"),
            F.when(~F.regexp_like(text, F.lit(r"[<\[]" + CONTROL)), unescape(text)).alias("text"))

    turns = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def checked_turn(role: Column, text: Column) -> Column:
    """A turn as written, with escapes where it doesn't come back without."""
    def comes_back(turn: Column) -> Column:
        return read_turns(turn) == F.array(F.struct(role.alias("role"), text.alias("text")))

    plain, escaped = write_turn(role, text), write_turn(F.url_encode(role), escape(text))
    return (F.when(F.coalesce(comes_back(plain), F.lit(False)), plain)
            .when(F.coalesce(comes_back(escaped), F.lit(False)), escaped)
            .otherwise(F.raise_error(F.concat(F.lit("turn doesn't survive formatting: "), escaped)).cast("string")))


def format_conversations(turns: DataFrame, *, id_column: str = "conv_id", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (id, ``turn``, ``role``,
    ``text``): id, ``formatted``, and ``loss_mask``, the stretches of it to
    learn from (``start`` from 0 and ``length`` in characters), one for each
    turn of ``learned_role``.

    Turns stand in order of ``turn``; ties follow role, then text, and repeated
    rows stay.  A NULL role or text counts as empty.  Rows without an id are
    one conversation."""
    rows = turns.select(F.col(id_column).alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    written = rows.withColumn("written", checked_turn(F.col("role"), F.col("text")))
    before = F.sum(F.length("written")).over(W.partitionBy("id").orderBy("turn", "role", "text", "written").rowsBetween(
        W.unboundedPreceding, -1))
    head = F.length(F.substring_index("written", "\n", 1)) + 1
    placed = written.select("id", "role", "written", F.coalesce(before, F.lit(0)).alias("at")).select(
        "id", F.struct("at", "written").alias("piece"), F.when(F.col("role") == learned_role, F.struct(
            (F.col("at") + head).alias("start"),
            (F.length("written") - head - len(END)).cast("long").alias("length"))).alias("learned"))
    return placed.groupBy("id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("piece")), lambda piece: piece["written"]), "").alias("formatted"),
        F.sort_array(F.collect_list("learned")).alias("loss_mask")).withColumnRenamed("id", id_column)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: the number of
    turns, what is learned from, and digests of both."""
    turns = F.transform(F.col("turns"), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.transform("loss_mask", lambda part: unescape(
        F.substr("formatted", (part["start"] + 1).cast("int"), part["length"].cast("int"))))
    return formatted.withColumns({"turns": read_turns(F.col("formatted")), "learned": F.array_join(learned, "")}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
