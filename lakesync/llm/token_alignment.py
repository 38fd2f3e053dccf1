"""Align the tokens that two tokenizers cut from the same text, and count which ids go together.

The first tokenizer is a byte-level BPE vocabulary, the second a SentencePiece model. Wherever tokens of
both end at the same byte, the text can be cut. The common ends are found by divide and conquer: in
each stretch of text, the token ends next to its middle are looked up among the other side's by
bisection; the nearest common end cuts the stretch in two, and both halves are treated alike. A
stretch without a common end inside is a group, which can't be cut further. All texts of a batch are
halved together, so a round costs a few array operations, however many stretches there are.

Each id of a group is linked to each id of the other side. Ids that are linked in many documents
mean much the same, which is what a table for moving embeddings between vocabularies is built from.

Both tokenizers see the text with a blank before it, and control strings inside texts as plain text. A
null or empty text has no tokens, and neither has one that a tokenizer can't give back as it was. Repeated rows count as documents of their own, and rows without an id keep their null.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.piece_encoding import SPACE
from lakesync.llm.words import slices
from lakesync.session import fresh_dir

ID_BITS = 20  # of a token id
LONG_BLANK = 100_000  # characters
SHORT = 16  # tokens; a stretch of no more is cut at all its common ends at once
FREQUENT_LINKS = 1_000_000  # id pairs whose counts are sent to every executor; the others are joined by a shuffle

# How the byte-level vocabulary cuts texts before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """A byte-level BPE vocabulary (JSON file) whose ids follow the order of its merges."""

    def __init__(self, vocabulary_file: str):
        import tiktoken

        self.file = vocabulary_file
        with open(vocabulary_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ids = [model["vocab"][token] for token in merged]
        if ids != sorted(ids):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        # What no merge makes, such as an end mark, is no part of ordinary text.
        ranks = {bytes(byte_of[c] for c in token): model["vocab"][token] for token in [*byte_of, *merged]}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.n_bytes[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def patient(self):
        """The same tokenizer in a slower library, which doesn't run out of stack on very long blanks."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode(self, text: str) -> list[int]:
        if len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._encode(" " + text), np.int32) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a blank before each text by itself."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.n_bytes = np.array([1 if self.model.is_byte(i) else len(p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


@dataclass
class Alignment:
    """Token ids of many texts end to end, and which tokens are the last of their group."""

    ids: tuple[np.ndarray, np.ndarray]
    text: tuple[np.ndarray, np.ndarray]
    last: tuple[np.ndarray, np.ndarray]
    n_texts: int

    def group(self, side: int) -> np.ndarray:
        """Number of each token's group."""
        return np.cumsum(self.last[side]) - self.last[side]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, both ids and number of links, once for each pair of ids linked in a text."""
        sides = []
        for side in (0, 1):  # ids that repeat in a group are multiplied, not paired one by one
            keys, counts = _counted(self.group(side) << ID_BITS | self.ids[side])
            groups = keys >> ID_BITS
            sides.append((keys & ((1 << ID_BITS) - 1), counts, np.searchsorted(groups, np.arange(self.last[0].sum() + 1)), groups))
        (a, times_a, _, groups), (b, times_b, first, _) = sides
        partners = np.diff(first)[groups]
        left = np.repeat(np.arange(len(a)), partners)
        right, _ = _ranges(first[groups], first[groups] + partners)
        text = self.text[0][self.last[0]][groups[left]]
        keys, counts = _counted((text << ID_BITS | a[left]) << ID_BITS | b[right], times_a[left] * times_b[right])
        low = (1 << ID_BITS) - 1
        return keys >> 2 * ID_BITS, keys >> ID_BITS & low, keys & low, counts

    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2`` in decimal ids, and where each text starts."""
        parts, order = [], []
        for side, end in ((0, ord("|")), (1, ord(";"))):
            digits = _decimals(int(self.ids[side].max(initial=0)) // 1000 * 1000 + 1000)[self.ids[side]]
            parts.append(np.column_stack([digits, np.where(self.last[side], end, ord(",")).astype(np.uint8)]))
            order.append(self.group(side) * 2 + side)
        rows = np.concatenate(parts)[np.argsort(np.concatenate(order), kind="stable")]
        text = np.sort(np.concatenate(self.text))
        filled = rows != 0
        ends = np.append(0, np.cumsum(filled.sum(1)))
        return rows[filled], ends[np.searchsorted(text, np.arange(self.n_texts + 1))]


def _counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs or the sum of its weights."""
    if not len(keys):
        return keys, keys
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sums = np.diff(np.append(begins, len(keys))) if weights is None else np.add.reduceat(weights[order], begins)
    return keys[begins], sums


@lru_cache(maxsize=2)
def _decimals(size: int) -> np.ndarray:
    """The ASCII digits of the numbers below ``size``, after zeros."""
    width = len(str(size))
    powers = 10 ** np.arange(width - 1, -1, -1)
    digits = (np.arange(size)[:, None] // powers % 10 + ord("0")).astype(np.uint8)
    digits[:, :-1][np.arange(size)[:, None] < powers[:-1]] = 0
    return digits


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to below its ``high``, and where each range begins among them."""
    sizes = high - low
    begins = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) - np.repeat(begins - low, sizes), begins


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of both sides end a group; ``first_*`` say where each text's tokens start.

    The ends are byte offsets over all texts, which must have as many bytes on both sides.
    """
    last = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    spans = np.stack([first_a[:-1], first_a[1:], first_b[:-1], first_b[1:]])
    spans = spans[:, spans[1] > spans[0]]
    last[0][spans[1] - 1] = last[1][spans[3] - 1] = True
    while spans.shape[1]:
        spans = spans[:, (spans[1] - spans[0] > 1) & (spans[3] - spans[2] > 1)]
        short = spans[1] - spans[0] <= SHORT
        inner, _ = _ranges(spans[0][short], spans[1][short] - 1)
        other = np.searchsorted(ends_b, ends_a[inner])
        common = ends_b[other] == ends_a[inner]
        last[0][inner[common]] = last[1][other[common]] = True
        spans = spans[:, ~short]
        middle = (spans[0] + spans[1] - 2) // 2
        cut, reach, open_ = np.full(spans.shape[1], -1), 0, np.arange(spans.shape[1])
        while len(open_):  # look further and further away from the middles
            low = np.maximum(middle[open_] - reach, spans[0][open_])
            high = np.minimum(middle[open_] + reach, spans[1][open_] - 2)
            near, begins = _ranges(low, high + 1)
            common = ends_b[np.searchsorted(ends_b, ends_a[near])] == ends_a[near]
            off = near - np.repeat(middle[open_], high + 1 - low)
            away = np.where(common, np.abs(off) << 1 | (off > 0), np.iinfo(np.int64).max)
            best = np.minimum.reduceat(away, begins)
            found = best != np.iinfo(np.int64).max
            cut[open_[found]] = middle[open_[found]] + np.where(best[found] & 1, best[found] >> 1, -(best[found] >> 1))
            whole = (low == spans[0][open_]) & (high == spans[1][open_] - 2)
            open_, reach = open_[~found & ~whole], max(1, reach * 4)
        spans, cut = spans[:, cut >= 0], cut[cut >= 0]
        other = np.searchsorted(ends_b, ends_a[cut])
        last[0][cut] = last[1][other] = True
        spans = np.concatenate([np.stack([spans[0], cut + 1, spans[2], other + 1]), np.stack([cut + 1, spans[1], other + 1, spans[3]])], 1)
    return last


def align(texts: list[str | None], tokenizers: tuple[ByteTokenizer, PieceTokenizer]) -> Alignment:
    """The aligned tokens of all texts."""
    filled = [text or "" for text in texts]
    encoded = [t.encode(filled) for t in tokenizers]
    n_bytes = np.array([len(text.encode()) + 1 if text else 0 for text in filled])
    spelled = [np.array([t.n_bytes[ids].sum() for ids in found]) for t, found in zip(tokenizers, encoded, strict=True)]
    kept = (n_bytes > 0) & (spelled[0] == n_bytes) & (spelled[1] == n_bytes)
    ids, text, ends, first = [], [], [], []
    for t, found in zip(tokenizers, encoded, strict=True):
        sizes = np.array([len(x) for x in found]) * kept
        flat = np.concatenate([x for x, keep in zip(found, kept, strict=True) if keep] or [np.zeros(0, np.int32)]).astype(np.int64)
        ids.append(flat)
        text.append(np.repeat(np.arange(len(texts)), sizes))
        ends.append(np.cumsum(t.n_bytes[flat], dtype=np.int64))
        first.append(np.append(0, np.cumsum(sizes)))
    return Alignment(tuple(ids), tuple(text), common_cuts(*ends, *first), len(texts))


@lru_cache(maxsize=1)
def _tokenizers(files: tuple[str, str]) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Kept from task to task, with the words they have seen."""
    return ByteTokenizer(files[0]), PieceTokenizer(files[1])


def _lists(values: np.ndarray, text: np.ndarray, n_texts: int, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)), pa.int32()), pa.array(values, kind))


def default_files(folder: str | None = None) -> tuple[str, str]:
    """A byte-level vocabulary and a SentencePiece model below ``folder`` or the environment's TOKENIZER_DIR."""
    return tuple(os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def align_documents(docs: DataFrame, files: tuple[str, str], tokens: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: number of tokens and groups, a digest of the groups, and its distinct links.

    ``tokens`` adds the ids of both sides and the place of each group's last token in them.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups_sha256": "string", "a": "array<int>", "b": "array<int>", "times": "array<long>"}
    kinds |= {"ids_a": "array<int>", "ids_b": "array<int>", "ends_a": "array<int>", "ends_b": "array<int>"} if tokens else {}

    def run(batches):
        tokenizers = _tokenizers(files)
        for part in slices(batches, "text"):
            found, n = align(part.column("text").to_pylist(), tokenizers), part.num_rows
            raw, starts = found.written()
            written = [raw[start : max(end - 1, start)].tobytes() for start, end in zip(starts[:-1], starts[1:], strict=True)]
            text, a, b, times = found.links()
            counts = [np.bincount(x, minlength=n) for x in (*found.text, found.text[0][found.last[0]])]
            columns = [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in written])]
            columns += [_lists(x, text, n, kind) for x, kind in ((a, pa.int32()), (b, pa.int32()), (times, pa.int64()))]
            if tokens:
                columns += [_lists(found.ids[side], found.text[side], n, pa.int32()) for side in (0, 1)]
                for side in (0, 1):
                    at = np.flatnonzero(found.last[side])
                    begins = np.searchsorted(found.text[side], found.text[side][at])
                    columns.append(_lists(at - begins, found.text[side][at], n, pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *kinds])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"doc_id {id_type}", *(f"{name} {kind}" for name, kind in kinds.items())]))


def link_counts(links: DataFrame) -> DataFrame:
    """(a, b, n, best): in how many documents two ids are linked, and whether ``a`` has no more common partner."""
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, files: tuple[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each document's tokens align, and how usual its links are among all documents.

    Counts of the most common id pairs go to all executors, up to ``FREQUENT_LINKS`` of them; the links of
    rarer pairs, of which there are few, meet their counts in a shuffle.
    """
    spark = docs.sparkSession
    paths = [fresh_dir(spark, name) for name in ("token-alignment", "token-links")]
    align_documents(docs, files, id_col=id_col, text_col=text_col).withColumn("row", F.monotonically_increasing_id()).write.parquet(paths[0])
    aligned = spark.read.parquet(paths[0])
    links = aligned.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    link_counts(links).write.parquet(paths[1])
    counts = spark.read.parquet(paths[1])

    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count(F.lit(1)).alias("pairs"))
    powers, held = {r["power"]: r["pairs"] for r in sizes.collect()}, 0
    least = 1 << (max(powers, default=0) + 1)
    while least > 1 and held + powers.get(int(math.log2(least)) - 1, 0) <= FREQUENT_LINKS:
        least >>= 1
        held += powers.get(int(math.log2(least)), 0)
    frequent = F.broadcast(counts.where(F.col("n") >= least))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    known = sums(links.join(frequent, ["a", "b"]))
    if least > 1:
        rare = links.join(frequent, ["a", "b"], "left_anti").join(counts.where(F.col("n") < least), ["a", "b"])
        known = known.union(sums(rare)).groupBy("row").agg(*[F.sum(c).alias(c) for c in known.columns[1:]])
    told = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(known, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *told, "groups_sha256")
