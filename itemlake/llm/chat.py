"""Formatting conversations for training.

A turn's content is a list of typed parts. A visitor flattens them in order: text parts
are written out, images, audio and documents leave a placeholder each and are recorded
as attachments with the number of tokens they expand to. Turns are framed by control
strings; such strings inside texts are escaped, so that a formatted conversation can be
read back exactly. Everything is built from column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
PART = "struct<type:string,text:string,ref:string,units:long>"
# Tokens a unit of each kind expands to: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 1024}


def escaped(text: Column) -> Column:
    """Text without control strings: ``<|`` gets a backslash in between, and one more
    where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _header(role: Column) -> Column:
    """A role as one line: line breaks and percent signs are percent-encoded."""
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(header: Column) -> Column:
    return unescaped(F.replace(F.replace(header, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def text_part(text: Column) -> Column:
    """Content that is one text; a null text is empty."""
    none = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            none.alias("ref"), F.lit(0).cast("long").alias("units")))


def _visited(parts: Column) -> Column:
    """The parts as written: texts, and a placeholder for each other part, ``<|unknown|>`` for
    kinds that UNIT_TOKENS doesn't have. Neighbouring texts are joined before they are
    escaped, since a control string could be dealt over several of them."""
    def run(first: Column, end: Column) -> Column:
        texts = F.transform(F.slice(parts, first + 1, end - first - 1), lambda p: F.coalesce(p["text"], F.lit("")))
        kind = F.get(parts, end - 1)["type"]
        known = F.when(kind.isin(*UNIT_TOKENS), kind).otherwise("unknown")
        after = F.when(end <= F.size(parts), F.concat(F.lit("<|"), known, F.lit("|>"))).otherwise("")
        return F.concat(escaped(F.array_join(texts, "")), after)

    places = F.sequence(F.lit(1), F.size(parts) + 1)
    others = F.filter(places, lambda i: ~F.get(parts, i - 1)["type"].eqNullSafe("text"))
    return F.array_join(F.zip_with(F.concat(F.array(F.lit(0)), F.slice(others, 1, F.size(others) - 1)), others, run), "")


def _attachments(parts: Column) -> Column:
    tokens = F.create_map(*(x for kind, n in UNIT_TOKENS.items() for x in (F.lit(kind), F.lit(n))))
    others = F.filter(parts, lambda p: ~p["type"].eqNullSafe("text"))
    return F.transform(others, lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"),
        (F.coalesce(p["units"], F.lit(1)) * F.coalesce(tokens[p["type"]], F.lit(1))).alias("tokens")))


def formatted(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation from rows of (``id_col``, turn, role, content), content an
    array of parts (type, text, ref, units). Returns ``id_col``, n_turns, ``formatted``,
    ``loss_spans`` (start and end, in code points, of what an assistant says) and
    ``attachments`` (turn, type, ref, tokens) in order.

    Turns are ordered by number, equal numbers by role and content, null ones first. Null
    roles are empty, as are null contents. Rows with a null id form one conversation."""
    role = F.coalesce("role", F.lit(""))
    turns = turns.select(id_col, "turn", role.alias("role"), F.coalesce("content", F.expr(f"CAST(array() AS array<{PART}>)"))
                         .alias("content"))
    head = F.concat(F.lit(START), _header(F.col("role")), F.lit("\n"))
    turns = turns.select("*", _visited(F.col("content")).alias("body"), head.alias("head"))
    length = F.length("head") + F.length("body") + len(END)
    order = Window.partitionBy(id_col).orderBy("turn", "role", "body", F.to_json("content"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (turns.withColumn("place", F.row_number().over(order))
              .withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")))
    said = F.struct("start", (F.col("start") + F.length("body")).alias("end"))
    row = F.struct("place", "turn", F.concat("head", "body", F.lit(END)).alias("text"),
                   F.when(F.col("role") == TRAINED_ROLE, said).alias("loss"), _attachments(F.col("content")).alias("files"))
    files = F.flatten(F.transform("rows", lambda r: F.transform(r["files"], lambda f: F.struct(
        r["turn"].alias("turn"), f["type"].alias("type"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))))
    return (placed.groupBy(id_col).agg(F.array_sort(F.collect_list(row)).alias("rows"))
            .select(id_col, F.size("rows").cast("long").alias("n_turns"),
                    F.array_join(F.transform("rows", lambda r: r["text"]), "").alias("formatted"),
                    F.filter(F.transform("rows", lambda r: r["loss"]), lambda s: s.isNotNull()).alias("loss_spans"),
                    files.alias("attachments")))


def read_back(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders stay in the text."""
    framed = F.slice(F.split(text, r"<\|im_start\|>", -1), F.lit(2), F.size(F.split(text, r"<\|im_start\|>", -1)))
    return F.transform(framed, lambda t: F.struct(
        _role(F.substring_index(t, "\n", 1)).alias("role"),
        unescaped(F.substring(t, F.instr(t, "\n") + 1, F.length(t) - F.instr(t, "\n") - len(END))).alias("text")))


def trained_text(text: Column, spans: Column) -> Column:
    """What the loss covers, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def digests(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from formatted conversations, as digests: ``id_col``, n_turns,
    turns_sha256 (role, line break, text, line break of each turn), loss_chars, loss_sha256
    (all text under the loss mask) and formatted_chars."""
    turns = read_back(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = trained_text(F.col("formatted"), F.col("loss_spans"))
    return conversations.select(
        id_col, F.size(turns).cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations of plain text (conv_id, turn, role, text) and reads them back."""
    return digests(formatted(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("content"))))
