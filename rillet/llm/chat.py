r"""Format conversations of typed content parts for training, and read them back.

Each part of a turn becomes text: text parts as they are, with control strings escaped
where neighbouring parts meet too, any other part a placeholder. A turn is ``<|role|>\n text <|end|>\n``. Strings
that could be taken for marks of this or another common template get a backslash
after their first character, one more than they had, so escaping can be undone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"
_CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]))"

#: Tokens that a placeholder stands for, where its part doesn't say.
PART_TOKENS = {"image": 256, "audio": 128, "document": 512}

PART = "struct<type:string,text:string,ref:string,tokens:bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1")


def text_part(text: Column) -> Column:
    """A turn's parts where all it has is a text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame, part_tokens: Mapping[str, int] = PART_TOKENS) -> DataFrame:
    """Format turns (conv_id, turn, role, parts) into one row per conversation.

    Returns conv_id, formatted, loss (start and length in characters of each
    assistant's text in ``formatted``), attachments (turn, type, ref, tokens of each part
    that isn't text, in order) and attachment_tokens. Turns go by number, equal
    numbers by role and text. Null texts, parts and roles are empty; an unknown type
    is a placeholder of no tokens. Null conversation ids are one conversation.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    default = F.create_map(*[F.lit(x) for pair in part_tokens.items() for x in pair])
    kind = lambda p: F.coalesce(p["type"], F.lit("text"))
    # A control string may be spread over several text parts, so they are joined before escaping.
    text = lambda p: F.coalesce(p["text"], F.lit(""))
    placeholder = lambda p: F.concat(F.lit("<|part:"), F.url_encode(kind(p)), F.lit("|>"))
    pieces = F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), lambda s, p: F.when(
        kind(p) == "text", F.struct(s["done"].alias("done"), F.concat(s["open"], text(p)).alias("open"))).otherwise(
        F.struct(F.concat(s["done"], escape(s["open"]), placeholder(p)).alias("done"), F.lit("").alias("open"))))
    body = F.concat(pieces["done"], escape(pieces["open"]))
    attached = F.transform(F.filter(parts, lambda p: kind(p) != "text"), lambda p: F.struct(
        F.col("turn"), p["type"].alias("type"), p["ref"].alias("ref"),
        F.coalesce(p["tokens"], F.try_element_at(default, p["type"]), F.lit(0)).cast("long").alias("tokens")))
    head = F.concat(F.lit("<|"), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("|>\n"))
    rows = turns.select("conv_id", "turn", "role", head.alias("head"), body.alias("body"), attached.alias("attached"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    placed = rows.select("*", F.row_number().over(order).alias("n"),
                         F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    loss = F.when(F.col("role") == "assistant", F.struct(
        (F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "n", F.concat("head", "body", F.lit(END)).alias("text"), loss.alias("loss"), "attached"))).alias("t"))
    return grouped.select("conv_id", F.array_join("t.text", "").alias("formatted"), F.array_compact("t.loss").alias("loss"),
                          F.flatten("t.attached").alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")
    role = lambda t: F.substring_index(t, "|>\n", 1)
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substr(role(t), F.lit(3))).alias("role"),
        unescape(F.substr(t, F.length(role(t)) + 4)).alias("text")))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: conv_id, n_turns,
    turns_sha256 (of role and text of each turn, each followed by a line end), loss_chars,
    loss_sha256 (of all text under the loss mask) and formatted_chars."""
    read = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                trained_text(F.col("formatted"), F.col("loss")).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
