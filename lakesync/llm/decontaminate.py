"""Find and remove benchmark passages in documents with a generalised suffix automaton.

The automaton holds every word sequence of every benchmark item. Reading a document word by word,
it tracks the longest sequence ending at the current word that some item contains; from
``window`` words on, those words are a leak. An item shorter than the window leaks as a whole.

Large item sets are searched in parts, one automaton after the other, and what they find is united.

Null and empty texts have no words and no leaks; items without words are ignored; item ids that
repeat count once; items without an id leak like others but cannot be named; every row gets a row, so repeated documents are reported alike.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.words import Words, found_in, slices, words_of

WINDOW = 10
# An automaton takes about 1 kB a word on each executor, so larger item sets are cut into parts.
MAX_BENCHMARK_CHARS = 5_000_000


class SuffixAutomaton:
    """All word sequences of a set of items, with the items that hold each window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ids = [item for item, _ in items]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.holders: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for n, (_, words) in enumerate(items):
            state = 0
            for w in words:
                state = above = self.step[state][w]
                while self.size[above] >= window and n not in self.holders.setdefault(above, set()):
                    self.holders[above].add(n)
                    above = self.link[above]
            if 0 < len(words) < window:
                self.short.setdefault(state, []).append((len(words), n))
        self.known = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.least = min([window, *(len(words) for _, words in items if words)])

    def _add(self, size: int, link: int, step: dict[int, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.step.append(step)
        return len(self.size) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of exactly ``state`` followed by ``word``; made from ``target`` if that is longer."""
        if self.size[target] == self.size[state] + 1:
            return target
        clone = self._add(self.size[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = clone
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new, state = self._add(self.size[last] + 1, 0, {}), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.step[state][word])
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(first word, end word, item) of every window or whole short item that occurs."""
        state = size = 0
        for i, w in enumerate(words):
            while state and w not in self.step[state]:
                state = self.link[state]
                size = self.size[state]
            if w not in self.step[state]:
                continue
            state, size = self.step[state][w], size + 1
            at = state
            while at > 0:
                if self.size[self.link[at]] < self.window <= min(size, self.size[at]):
                    for n in self.holders[at]:
                        yield i + 1 - self.window, i + 1, n
                for length, n in self.short.get(at, ()):
                    if length <= size:
                        yield i + 1 - length, i + 1, n
                at = self.link[at]


def benchmark_parts(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> list[DataFrame]:
    """The items, dealt by a hash over as many parts as keep each automaton small."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars <= MAX_BENCHMARK_CHARS:
        return [items]
    n = math.ceil(2 * chars / MAX_BENCHMARK_CHARS)  # half full on average, as hashes deal unevenly
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i) for i in range(n)]


def build_automaton(items: DataFrame, window: int = WINDOW) -> SuffixAutomaton:
    """Read one part of the benchmark items into an automaton."""
    rows = sorted(set(map(tuple, items.collect())), key=lambda row: (row[0] is None, row[0] or "", row[1]))
    if not rows:
        return SuffixAutomaton([], window)
    found = words_of(pa.array([text for _, text in rows], pa.string()))
    first = found.first()
    return SuffixAutomaton([(item, found.hashes[first[n] : first[n + 1]].tolist()) for n, (item, _) in enumerate(rows)], window)


def _leaks(found: Words, automaton: SuffixAutomaton) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words lie in a leak, and the items that leak into each text."""
    hit = np.zeros(len(found.hashes), bool)
    items: dict[int, set[str]] = {}
    known, _ = found_in(found.hashes, automaton.known)
    edges = np.flatnonzero(np.diff(np.concatenate([[-1], np.where(known, found.text, -1), [-1]])))
    for start, end in zip(edges[:-1], edges[1:], strict=True):  # runs of benchmark words within one text
        if known[start] and end - start >= automaton.least:
            for a, b, n in automaton.matches(found.hashes[start:end].tolist()):
                hit[start + a : start + b] = True
                named = items.setdefault(int(found.text[start]), set())
                if automaton.ids[n] is not None:
                    named.add(automaton.ids[n])
    return hit, items


def _search(docs: DataFrame, benchmark: DataFrame, window: int, text_col: str) -> tuple[DataFrame, Callable]:
    """The documents, maybe with more columns, and what gives the leaks of a batch of them."""
    context, parts = docs.sparkSession.sparkContext, benchmark_parts(benchmark)
    if len(parts) == 1:
        shared = context.broadcast(build_automaton(parts[0], window))
        return docs, lambda part, found: _leaks(found, shared.value)

    # Leaks depend on the text alone, so those of each part are kept by its digest.
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    texts = docs.select(digest.alias("_digest"), F.col(text_col).alias("text"))

    def search(automaton):
        def run(batches):
            for part in slices(batches, "text"):
                found = words_of(part.column("text"))
                hit, items = _leaks(found, automaton.value)
                first, leaking = found.first(), sorted(items)
                places = [np.flatnonzero(hit[first[n] : first[n + 1]]).tolist() for n in leaking]
                columns = [part.column("_digest").take(pa.array(leaking, pa.int64())), pa.array(places, pa.list_(pa.int32())), pa.array([sorted(items[n]) for n in leaking], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["_digest", "_places", "_items"])

        return run

    leaks = None
    for items in parts:  # one automaton at a time in the executors' memory
        shared = context.broadcast(build_automaton(items, window))
        found = texts.mapInArrow(search(shared), "_digest string, _places array<int>, _items array<string>").dropDuplicates(["_digest"]).checkpoint()
        shared.unpersist()
        leaks = found if leaks is None else leaks.union(found)
    united = leaks.groupBy("_digest").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("_places", "_items")])

    def read(part, found):
        hit, items, first = np.zeros(len(found.hashes), bool), {}, found.first()
        for n, (places, names) in enumerate(zip(part.column("_places").to_pylist(), part.column("_items").to_pylist(), strict=True)):
            if places is not None:
                hit[first[n] + np.array(places, np.int64)] = True
                items[n] = set(names)
        return hit, items

    return docs.withColumn("_digest", digest).join(united, "_digest", "left").drop("_digest"), read


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: words, leaked words, the leaking items in order, and a digest of their ids."""
    rows, leaks = _search(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), benchmark, window, "text")

    def scan(batches):
        for part in slices(batches, "text"):
            found = words_of(part.column("text"))
            hit, items = leaks(part, found)
            ids = [sorted(items.get(n, ())) for n in range(part.num_rows)]
            hits = np.bincount(found.text[hit], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(found.per_text, pa.int64()),
                    pa.array(hits, pa.int64()),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in ids]),
                    pa.array(hits > 0),
                    pa.array(ids, pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>")


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.5, text_col: str = "text") -> DataFrame:
    """Cut leaked passages out of the texts; drop documents of which they are over ``max_coverage``.

    All columns stay as they are but the text; a document without leaks keeps its exact text.
    """
    rows, leaks = _search(docs, benchmark, window, text_col)

    docs_columns = docs.columns

    def clean(batches):
        for part in slices(batches, text_col):
            found = words_of(part.column(text_col))
            hit, items = leaks(part, found)
            part = part.select(docs_columns)
            if items:
                texts, keep, first = part.column(text_col).to_pylist(), np.ones(part.num_rows, bool), found.first()
                for n in items:
                    mine = hit[first[n] : first[n + 1]]
                    keep[n] = mine.mean() <= max_coverage
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], mine, [0]]).astype(np.int8))) + first[n]
                    kept, at = [], found.offsets[n]
                    for a, b in edges.reshape(-1, 2):
                        kept.append(found.raw[at : found.starts[a]].tobytes())
                        at = found.ends[b - 1]
                    kept.append(found.raw[at : found.offsets[n + 1]].tobytes())
                    texts[n] = b"".join(kept).decode()
                index = part.schema.get_field_index(text_col)
                part = part.set_column(index, part.schema.field(index), pa.array(texts, part.schema.field(index).type)).filter(pa.array(keep))
            yield part

    return rows.mapInArrow(clean, docs.schema)
