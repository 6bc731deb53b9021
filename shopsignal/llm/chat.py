"""Formats conversations as training text, with Spark expressions only.

A block holds consecutive turns of one role:

    <|start|>user<|text|>first turn<|next|>second turn<|end|>

Control strings inside texts and roles, those above and the usual ones of other chat
templates, are escaped, so the formatted text reads back to exactly the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    r"""`\` doubles; `<` and `[` that open a control string become `\l` and `\b`."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, r"<(?=\||/?s>)", r"\\l")
    return F.regexp_replace(text, r"\[(?=/?INST\])", r"\\b")


def unescaped(text: Column) -> Column:
    """The text before `escaped`; doubled marks are set apart first."""
    parts = F.split(text, r"\\\\")
    plain = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("[")))
    return F.array_join(plain, "\\")


def ends_of(lengths: Column) -> Column:
    """Running sums."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.slice(F.array(F.lit(0).cast("long")), 1, 0).alias("all"))

    def add(so_far: Column, length: Column) -> Column:
        end = so_far["sum"] + length
        return F.struct(end.alias("sum"), F.concat(so_far["all"], F.array(end)).alias("all"))

    return F.aggregate(lengths, start, add, lambda done: done["all"])


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """(conv_id, formatted, learned) from rows of (conv_id, turn, role, text).

    `learned` is the loss mask: start and length, in code points, of every stretch of the
    formatted text to learn from. Those are the texts of `learned_role`, without any mark.

    Turns are sorted by turn, then role and text; repeated rows stay. A null text or
    role is an empty one; rows with a null conv_id form one conversation. An empty
    table gives no rows. A conversation must fit into one row."""
    said = F.struct(
        "turn",
        F.coalesce(escaped(F.col("role")), F.lit("")).alias("role"),
        F.coalesce(escaped(F.col("text")), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    # A block opens where the role changes; other turns continue the one before.
    opens = lambda t, i: (i == 0) | (F.get(F.col("turns"), i - 1)["role"] != t["role"])
    mark = lambda t, i: F.when(
        opens(t, i), F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), t["role"], F.lit(TEXT))
    ).otherwise(F.lit(NEXT))
    written = sorted_turns.select("conv_id", "turns", F.transform("turns", lambda t, i: F.concat(mark(t, i), t["text"])).alias("written"))
    placed = written.select(
        "conv_id",
        F.concat(F.array_join("written", ""), F.lit(END)).alias("formatted"),
        F.arrays_zip("turns", ends_of(F.transform("written", lambda w: F.length(w).cast("long"))).alias("end")).alias("turns"),
    )
    of_role = F.filter("turns", lambda t: t["turns"]["role"] == escaped(F.lit(learned_role)))
    length = lambda t: F.length(t["turns"]["text"]).cast("long")
    stretch = lambda t: F.struct((t["end"] - length(t)).alias("start"), length(t).alias("length"))
    return placed.select("conv_id", "formatted", F.transform(of_role, stretch).alias("learned"))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask as it was said, in order, with nothing between."""
    return F.array_join(
        F.transform(learned, lambda m: unescaped(F.substring(formatted, (m["start"] + 1).cast("int"), m["length"].cast("int")))), ""
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns) with the role and text of every turn, read from formatted text."""
    blocks = F.filter(F.split("formatted", r"<\|start\|>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substring(block, F.length(role) + len(TEXT) + 1, F.length(block) - F.length(role) - len(TEXT) - len(END))
        return F.transform(
            F.split(body, r"<\|next\|>"), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text"))
        )

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, turns_of)))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reports what the formatted text holds: the number of
    turns, a digest of all turns, the length and digest of the text under the loss mask, and
    the formatted length."""
    read = read_turns(format_conversations(turns))
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("learned", learned_text(F.col("formatted"), F.col("learned"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
