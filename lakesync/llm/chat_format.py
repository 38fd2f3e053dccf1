"""Chat formatting: conversations of typed content parts as one training text with a loss mask.

A turn is written ``<|im_start|>role``, a line break, its content and ``<|im_end|>``. Content parts
are visited in order: text parts are kept, and every image, audio or document part becomes a
numbered placeholder such as ``<|image:1|>``, recorded with its reference and with the number of
tokens that the model will put in its place. Strings inside texts that a model could take for
controls get a backslash after their first character; reading back removes it.

Null texts and roles count as empty; a turn without parts has empty content. Turns with equal
numbers are ordered by role and content, and repeated rows are repeated turns. A conversation is
one output string, so its turns meet in one row; they are rendered before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Control strings of common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
START, END = "<|im_start|>", "<|im_end|>\n"

# Tokens that take a placeholder's place, by part type and unit (an image, a second, a page).
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART_TYPE = "struct<type:string,text:string,ref:string,units:bigint>"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, also into those that already have some."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){_CONTROL_TAIL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL_TAIL}", "$1$2")


def text_part(text: Column) -> Column:
    """Content of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(1).cast("long").alias("units")))


def format_conversations(turns: DataFrame, parts: Column, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, ``n_turns``, ``loss_spans`` and ``attachments``.

    ``parts`` gives a turn's content as an array of ``PART_TYPE``. Spans count code points of
    ``formatted``, end exclusive, and cover what the trained role says.
    """
    rows = turns.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.regexp_replace(escape(F.coalesce(F.col(role_col), F.lit(""))), "\n", "<|nl|>").alias("role"),
        (F.coalesce(F.col(role_col), F.lit("")) == trained_role).alias("trained"),
        F.coalesce(parts.cast(f"array<{PART_TYPE}>"), F.array().cast(f"array<{PART_TYPE}>")).alias("parts"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", F.col("parts").cast("string"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    files = F.filter("parts", lambda p: ~p["type"].eqNullSafe("text"))
    numbered = rows.withColumn("files", files).withColumn("first_file", F.coalesce(F.sum(F.size("files")).over(before), F.lit(0)))

    # Text parts up to the next file are joined before they are escaped: a control string may begin in one and end in another.
    at = F.filter(F.transform("parts", lambda p, i: F.when(~p["type"].eqNullSafe("text"), i + 1)), lambda i: i.isNotNull())
    bounds = F.concat(F.array(F.lit(0)), at, F.array(F.size("parts") + 1))

    def visit(i: Column) -> Column:
        """The text before file ``i`` of the turn, and the file's placeholder."""
        start, end = F.get("bounds", i), F.get("bounds", i + 1)
        texts = F.transform(F.slice("parts", start + 1, end - start - 1), lambda p: F.coalesce(p["text"], F.lit("")))
        kind, number = F.coalesce(F.get("files", i)["type"], F.lit("file")), (F.col("first_file") + i + 1).cast("string")
        placeholder = F.when(i < F.size("files"), F.concat(F.lit("<|"), kind, F.lit(":"), number, F.lit("|>"))).otherwise("")
        return F.concat(escape(F.array_join(texts, "")), placeholder)

    costs = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    attachments = F.transform(
        "files",
        lambda p, i: F.struct(
            (F.col("first_file") + i + 1).alias("number"),
            p["type"].alias("type"),
            p["ref"].alias("ref"),
            (F.coalesce(costs[F.coalesce(p["type"], F.lit("file"))], F.lit(1)) * F.coalesce(p["units"], F.lit(1))).alias("n_tokens"),
        ),
    )
    head = F.concat(F.lit(START), "role", F.lit("\n"))
    content = F.array_join(F.transform(F.sequence(F.lit(0), F.size("files")), visit), "")
    rendered = numbered.withColumn("bounds", bounds).select(
        "*", head.alias("head"), content.alias("content"), attachments.alias("attached")
    ).withColumn("size", F.length("head") + F.length("content") + len(END))
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = rendered.withColumn("start", start).withColumn("from", F.col("start") + F.length("head"))
    turn = F.struct("start", F.concat("head", "content", F.lit(END)).alias("text"), "trained", "from", (F.col("from") + F.length("content")).alias("to"), "attached")
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["from"].alias("start"), t["to"].alias("end")))
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.col("turns.text"), "").alias("formatted"),
        spans.alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), with controls in texts restored."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        content = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.regexp_replace(role, r"<\|nl\|>", "\n")).alias("role"), unescape(content).alias("text"))

    return F.transform(pieces, turn)


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, with controls restored."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
