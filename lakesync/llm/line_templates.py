"""Drop lines that recur across documents, also where fields in them vary.

Lines are parsed into a tree of fixed depth, as log parsers do: the number of tokens and the leading
tokens, with numbers masked, lead to a leaf. A leaf holds several templates: its lines are grouped
four times, by the first and by the second half of the tokens after the leading ones, and by every
other token. In each group the most frequent token of every place gives a template. A line belongs
to it when enough of the tokens after the leading ones agree; numbers are fields and never agree.
Of its templates a line takes the one with most lines.

A template counts when ``MIN_DOCS`` documents hold it, so two texts that differ in one word both
stay. Of such a template only the lines in the document with the smallest id stay. All other lines,
also short ones and those in scripts without blanks, recur only as exact copies, in two documents
or more.

Null texts stay null, and blank lines always stay. Rows without an id keep their text. Repeated rows
lose the same lines. A document can end up empty. Other columns may have any name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.llm.words import slices, text_bytes
from lakesync.session import fresh_dir

LEADING_TOKENS = 3
AGREEMENT = 0.8  # share of the tokens after the leading ones in which a line agrees with its template
MIN_TOKENS = LEADING_TOKENS + 5  # of a line that may vary in one place and still agree
MIN_DOCS = 3  # that hold a template with varying fields
NUMBER_TOKEN = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"  # every token with a digit, written "0" in masked lines


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _murmur3(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of many stretches of bytes, equal to those of the SQL function ``hash``."""
    fours = np.ndarray((len(raw),), "<u4", np.append(raw, np.zeros(4, np.uint8)).data, strides=(1,))
    singles = raw.view(np.int8)
    found, at = np.full(len(starts), 42, np.uint32), starts.copy()

    def take(some: np.ndarray, block: np.ndarray, width: int) -> None:
        block = block * np.uint32(0xCC9E2D51)
        block = (block << np.uint32(15) | block >> np.uint32(17)) * np.uint32(0x1B873593)
        h = found[some] ^ block
        found[some] = (h << np.uint32(13) | h >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
        at[some] += width

    some = np.flatnonzero(ends - at >= 4)
    while len(some):
        take(some, fours[at[some]], 4)
        some = some[ends[some] - at[some] >= 4]
    some = np.flatnonzero(at < ends)
    while len(some):
        take(some, singles[at[some]].astype(np.int32).view(np.uint32), 1)
        some = some[at[some] < ends[some]]
    h = found ^ (ends - starts).astype(np.uint32)
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return h ^ h >> np.uint32(16)


def _token_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two bytes for every token of trimmed lines, and where each line's tokens start (one more at the end).

    They are enough to compare lines place by place, and a fraction of the text to shuffle.
    """
    raw, at = text_bytes(lines)
    spaces, filled = np.flatnonzero(raw == ord(" ")), np.flatnonzero(np.diff(at))
    starts = np.sort(np.concatenate([at[filled], spaces + 1]), kind="stable")
    ends = np.sort(np.concatenate([at[filled + 1], spaces]), kind="stable")
    return (_murmur3(raw, starts, ends) >> np.uint32(16)).astype(np.uint16).view(np.int16), np.searchsorted(starts, at)


NUMBER = int(_token_hashes(pa.array(["0"]))[0][0])


def _with_tokens(batches):
    """Put the hashes of the tokens after the leading ones in place of the masked text."""
    for part in slices(batches, "masked"):
        hashes, first = _token_hashes(part.column("masked"))
        sizes = np.diff(first)
        varying = np.arange(len(hashes)) - np.repeat(first[:-1], sizes) >= LEADING_TOKENS
        ends = np.cumsum(np.maximum(sizes - LEADING_TOKENS, 0))
        tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(hashes[varying]))
        names = ["doc", "line", "leaf", "form"]
        yield pa.RecordBatch.from_arrays([*[part.column(name) for name in names], tokens], [*names, "tokens"])


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that can be dropped: document, key, and for longer ones the leaf, form and tokens after the leading ones."""
    split = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.explode(F.split(text_col, "\n")).alias("line"))
    filled = split.where(F.col("line").rlike(r"(?U)\S"))
    text = F.trim("line")
    without_numbers = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace(text, NUMBER_TOKEN, "0")).otherwise(text)
    masked = filled.select("doc", _line_key(F.col("line")).alias("line"), without_numbers.alias("masked"))
    tokens = F.length("masked") - F.length(F.replace("masked", F.lit(" "))) + 1
    leaf = F.xxhash64(tokens, F.substring_index("masked", " ", LEADING_TOKENS))
    longer = [F.when(tokens >= MIN_TOKENS, c).alias(name) for name, c in (("leaf", leaf), ("form", F.xxhash64("masked")), ("masked", F.col("masked")))]
    id_type = masked.schema["doc"].dataType.simpleString()
    return masked.select("doc", "line", *longer).mapInArrow(_with_tokens, f"doc {id_type}, line long, leaf long, form long, tokens array<short>")


def _forms(lines: DataFrame) -> DataFrame:
    """Distinct masked lines of the leaves with enough lines: leaf, form, tokens after the leading ones, number of lines."""
    longer = lines.where("leaf IS NOT NULL")
    crowded = longer.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"), F.max("doc").alias("last"))
    leaves = crowded.where((F.col("n") >= MIN_DOCS) & (F.col("first") != F.col("last"))).select("leaf")
    forms = longer.select("leaf", "form", "tokens").join(leaves, "leaf")
    return forms.groupBy("leaf", "form").agg(F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).checkpoint()


def _templates(forms: DataFrame) -> DataFrame:
    """(form, template) of the lines that agree with a template of their leaf."""
    half = F.floor(F.size("tokens") / 2)
    parts = [
        F.filter("tokens", lambda t, i: i < half),
        F.filter("tokens", lambda t, i: i >= half),
        F.filter("tokens", lambda t, i: i % 2 == 0),
        F.filter("tokens", lambda t, i: i % 2 == 1),
    ]
    keys = F.array(*[F.xxhash64("leaf", F.lit(number), part) for number, part in enumerate(parts)])
    grouped = forms.select("form", "n", F.explode(keys).alias("template"))
    crowded = grouped.groupBy("template").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCS).select("template")
    members = grouped.join(crowded, "template").join(forms.select("form", "tokens"), "form")
    places = members.select("template", "n", F.posexplode("tokens").alias("place", "token"))
    counted = places.groupBy("template", "place", "token").agg(F.sum("n").alias("n"))
    usual = counted.groupBy("template", "place").agg(F.max(F.struct("n", "token")).token.alias("token"))
    wording = usual.groupBy("template").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).token.alias("usual"))
    same = F.size(F.filter(F.zip_with("tokens", "usual", lambda a, b: (a == b) & (a != NUMBER)), lambda agrees: agrees))
    agreeing = members.join(wording, "template").where(same >= AGREEMENT * F.size("tokens")).select("form", "template", "n")
    sizes = agreeing.groupBy("template").agg(F.sum("n").alias("lines"))
    return agreeing.join(sizes, "template").groupBy("form").agg(F.max(F.struct("lines", "template")).template.alias("template"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dropped: str | None = None) -> DataFrame:
    """The documents without recurring lines; ``dropped`` names a column for how many went."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "lines")
    _lines(docs, id_col, text_col).write.parquet(path)
    lines = spark.read.parquet(path)
    templates = _templates(_forms(lines)).checkpoint()
    held = lines.select("doc", "form").join(templates, "form").groupBy("template").agg(F.count_distinct("doc").alias("docs"))
    varied = templates.join(held.where(F.col("docs") >= MIN_DOCS), "template").select("form", "template")
    placed = lines.select("doc", "line", "form").join(varied, "form", "left").select("doc", "line", F.coalesce("template", "line").alias("template"))
    recurring = placed.groupBy("template").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last").drop("last")
    gone = placed.join(recurring, "template").where("doc != first").groupBy("doc").agg(F.collect_set("line").alias("lines"))
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    joined = row.join(gone, F.col("row")[id_col] == F.col("doc"), "left")
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", _line_key(line)))
    joined = joined.withColumn("kept", F.when(F.col("doc").isNotNull(), kept))
    cleaned = F.when(F.col("doc").isNotNull(), F.array_join("kept", "\n")).otherwise(text)
    count = F.when(F.col("doc").isNotNull(), F.size(F.split(text, "\n")) - F.size("kept")).otherwise(0)
    columns = [(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    return joined.select(*columns, *([count.cast("long").alias(dropped)] if dropped else []))
