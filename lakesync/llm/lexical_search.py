"""Ranked lexical search with the Best Position Algorithm over impact lists.

A term adds an impact to a document's score that depends on how often it occurs there, on the length of
the document, and on how rare the term is. Documents are cut into segments of bounded size; each has,
for every term, the list of its documents by falling impact.

For a query, the lists of its terms are read in step from the top. A document met for the first time is
looked up in all lists at once, which gives its whole score and marks its positions as seen. The best
position of a list is the last one up to which all have been seen. No document that is still unseen
can score more than the impacts at the best positions add up to. Once that sum is strictly
below the lowest score among the best found so far, the segment is done. With equality it isn't:
an unseen document could tie and win by its smaller id. The best of all segments are then ranked.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with ``A-Z``
lower-cased. Null and empty texts have no terms: such documents are never found, and such queries find
nothing. Equal scores rank by ascending document id, null ids last; repeated documents rank apiece.
Repeated queries with one id are searched once each, and their results aren't told apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm.words import found_in, slices, words_of
from lakesync.session import fresh_dir

SEGMENT_POSTINGS = 1_000_000  # entries of the impact lists that a task holds at once
MAX_QUERY_CHARS = 5_000_000  # of the queries searched together; larger sets are searched in parts
FIRST_DEPTH = 16  # positions read at first in each list
MERGE_GROUPS = 256


class Queries:
    """Queries as terms and how often each occurs, over a common sorted vocabulary."""

    def __init__(self, ids: list, texts: list[str | None]):
        found = words_of(pa.array(texts, pa.string()))
        self.ids = ids
        self.vocabulary = np.unique(found.hashes)
        _, term = found_in(found.hashes, self.vocabulary)
        first = found.first()
        self.terms = [np.unique(term[first[n] : first[n + 1]], return_counts=True) for n in range(len(ids))]


def query_parts(queries: DataFrame, id_col: str, text_col: str) -> list[DataFrame]:
    """The queries, dealt by a hash over as many parts as keep each small."""
    rows = queries.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars <= MAX_QUERY_CHARS:
        return [rows]
    n = math.ceil(2 * chars / MAX_QUERY_CHARS)  # half full on average, as hashes deal unevenly
    return [rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


class Segment:
    """The impact lists of some documents, and the same entries by document."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        self.first = np.searchsorted(doc, np.arange(n_docs + 1))  # entries are ordered by document
        self.term, self.impact = term, impact
        order = np.lexsort((-impact, term))
        self.list_doc, self.list_impact = doc[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.position = np.empty(len(order), np.int64)  # of each entry among all lists
        self.position[order] = np.arange(len(order))
        self.known = np.zeros(n_docs, bool)
        self.seen = np.zeros(len(order) + 1, bool)
        self.times = np.zeros(n_terms, np.int64)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0, and these; earlier ones win ties."""
        start, end = self.start[terms], self.start[terms + 1]
        filled = end > start
        terms, times, start, end = terms[filled], times[filled], start[filled], end[filled]
        self.times[terms] = times
        reached, depth, marked = start.copy(), FIRST_DEPTH, []  # first position not seen, by list
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(terms):
            stop = np.minimum(np.maximum(start + depth, reached), end)
            sizes = stop - reached
            read = np.arange(sizes.sum()) + np.repeat(reached - np.cumsum(sizes) + sizes, sizes)
            met = np.unique(self.list_doc[read])
            met = met[~self.known[met]]
            self.known[met] = True
            # Direct access: all entries of the documents just met.
            held = self.first[met + 1] - self.first[met]
            begins = np.cumsum(held) - held
            entries = np.arange(held.sum()) + np.repeat(self.first[met] - begins, held)
            weight = self.times[self.term[entries]]
            if len(met):
                marked.append((met, positions := self.position[entries[weight > 0]]))
                self.seen[positions] = True
                docs = np.append(docs, met)
                scores = np.append(scores, np.add.reduceat(weight * self.impact[entries], begins))
            top = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[top], scores[top]
            for n, (at, last) in enumerate(zip(stop.tolist(), end.tolist(), strict=True)):
                while at < last and self.seen[at]:  # step over what direct accesses have seen
                    block = self.seen[at : min(at + 256, last)]
                    gap = int(block.argmin())
                    at += gap if not block[gap] else len(block)
                reached[n] = at
            # An unseen document lies below the best position of every list, if it is there at all.
            below = np.where(reached < end, self.list_impact[reached - 1], 0)
            if (reached >= end).all() or (len(docs) == k and (below * times).sum() < scores[-1]):
                break
            depth *= 2
        self.times[terms] = 0
        for met, positions in marked:
            self.known[met] = self.seen[positions] = False
        return docs[scores > 0], scores[scores > 0]


def _postings(docs: DataFrame, shared) -> DataFrame:
    """For each document its number of terms, and which terms of the queries occur how often."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(shared.value.vocabulary), 1)
        for part in slices(batches, "text"):
            found = words_of(part.column("text"))
            asked, term = found_in(found.hashes, shared.value.vocabulary)
            keys, counts = np.unique(found.text[asked] * size + term[asked], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(part.num_rows + 1) * size), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (keys % size, counts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.per_text, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, f"doc_id {id_type}, n long, terms array<int>, counts array<int>")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows gathered until their entries fill a segment."""
    held, entries = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            held.append(part)
            entries += len(pc.list_flatten(part.column("terms")))
            if entries >= SEGMENT_POSTINGS:
                yield pa.Table.from_batches(held)
                held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_part(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = queries.collect()  # of bounded size, see query_parts
    shared = spark.sparkContext.broadcast(Queries([r["item_id"] for r in rows], [r["text"] for r in rows]))
    path = fresh_dir(spark, "search-postings")
    _postings(docs, shared).write.parquet(path)
    postings = spark.read.parquet(path)
    n_docs, n_terms = postings.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    frequency = np.zeros(len(shared.value.vocabulary), np.int64)
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        frequency[r["term"]] = r["count"]
    weights = spark.sparkContext.broadcast(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64))
    item_type, id_type = queries.schema["item_id"].dataType, docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        for table in _segments(batches):
            table = table.take(pc.sort_indices(table.column("doc_id"), null_placement="at_end")).combine_chunks()
            sizes = pc.list_value_length(table.column("terms")).to_numpy()
            doc = np.repeat(np.arange(table.num_rows), sizes)
            term, times = (pc.list_flatten(table.column(c)).to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 100 - 25 + 25 * table.column("n").to_numpy() * n_docs // max(n_terms or 0, 1)
            impact = weights.value[term] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
            segment = Segment(doc, term, impact, table.num_rows, len(asked.vocabulary))
            found = [segment.best(*terms, k) for terms in asked.terms]
            item = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
            docs, scores = (np.concatenate([np.zeros(0, np.int64), *(f[side] for f in found)]) for side in (0, 1))
            columns = [pa.array(item, pa.int32()), table.column("doc_id").take(pa.array(docs)).combine_chunks(), pa.array(scores)]
            yield from pa.Table.from_arrays(columns, ["item", "doc_id", "score"]).to_batches()

    found = postings.select("doc_id", "n", "terms", "counts").mapInArrow(run, f"item int, doc_id {id_type.simpleString()}, score long")
    names = spark.createDataFrame(list(enumerate(shared.value.ids)), f"item int, item_id {item_type.simpleString()}")
    ranked = found.withColumn("merge", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for group in (["item", "merge"], ["item"]):  # in two steps, so that many segments don't meet in one task
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank from 1, doc_id and score."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    parts = [_search_part(texts, part, k) for part in query_parts(queries, item_col, query_col)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found
