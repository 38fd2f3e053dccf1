"""Passages that repeat across documents, found with a distributed, sparse suffix array.

Every string of ``MATCH`` bytes that also starts in a document with a smaller id is removed there. Of
the suffixes starting inside such a string, one is chosen by its content alone: the one whose first
``LEAD`` bytes hash lowest. Equal strings therefore choose the same suffix, and comparing the chosen
suffixes with the bytes around them finds every repeat, at a twentieth of all positions.

1. Suffixes whose leading bytes occur in one document only are set aside.
2. The others are dealt to ranges of leading bytes, cut at splitters taken from a sample. Strings with
   equal leading bytes meet in one range, so no repeat crosses a boundary.
3. Each range sorts its strings by multikey quicksort, eight bytes at a time, and finds for each the
   smallest document that holds it.

Documents are handled in groups of about ``GROUP_BYTES``; a group sends each different string once, so
a passage of very many documents costs a few rows a group. Null texts count as empty. Rows without
an id come after all others, and rows with the same id never repeat each other.
"""

from __future__ import annotations

import hashlib
import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.words import _powers, found_in, mix, text_bytes

MATCH, LEAD = 50, 16
WINDOW = MATCH - LEAD + 1  # suffixes that start in a string early enough to have their lead inside it
GROUP_BYTES = 4 << 20
SAMPLE_BYTES = 2 << 20  # text from which the splitters are taken; it only balances the load
CHUNK = 1 << 16

LAST = np.iinfo(np.int64).max
PLACE = np.uint64(0xFFFFFF)


def _words8(raw: np.ndarray) -> np.ndarray:
    """The eight bytes at every position as one number."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    return np.ndarray((len(raw),), "<u8", padded.data, strides=(1,))


def _lead_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def _chosen(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string start the position of its chosen suffix; for every position its lead's hash."""
    n = len(raw)
    at, leads = np.zeros(max(n - MATCH + 1, 0), np.int64), np.zeros(n, np.uint64)
    for start in range(0, len(at), CHUNK):
        part = raw[start : start + CHUNK + MATCH - 1]
        eight = _words8(part)
        count = len(part) - LEAD + 1
        lead = _lead_hash(eight[:count], eight[8 : 8 + count])
        low = (lead & ~PLACE) | np.arange(count, dtype=np.uint64)
        width = 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        at[start : start + len(low)] = (low & PLACE).astype(np.int64) + start
        leads[start : start + count] = lead
    return at, leads


class Group:
    """The strings of a group of documents, joined where they follow each other and share a suffix."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("id").to_numpy()
        texts = table.column("text").combine_chunks()
        self.raw, self.offsets = text_bytes(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts)
        at, leads = _chosen(self.raw)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))[: len(at)]
        inside = np.arange(len(at)) + MATCH <= self.offsets[doc + 1]
        run = np.where(inside, at * 1, -1)
        begins = np.flatnonzero(np.diff(run, prepend=-2) | np.diff(doc, prepend=-1)) if len(run) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(begins, len(run)))
        real = run[begins] >= 0
        self.start, self.count = begins[real], sizes[real]
        self.suffix, self.doc = run[self.start], doc[self.start]
        self.owner = self.ids[self.doc]
        self.lead = leads[self.suffix]

    @cached_property
    def digest(self) -> np.ndarray:
        """A hash of each joined string, of where its suffix starts and of how many strings it joins."""
        up, down = _powers(len(self.raw))
        total = np.zeros(len(self.raw) + 1, np.uint64)
        np.cumsum((self.raw + np.uint64(1)) * up, out=total[1:])
        end = self.start + self.count + MATCH - 1
        body = mix((total[end] - total[self.start]) * down[self.start])
        return mix(body + (self.suffix - self.start).astype(np.uint64) * np.uint64(256) + self.count.astype(np.uint64))

    def leads_of_several(self) -> np.ndarray:
        """The leads that stand in more than one document of the group."""
        order = np.argsort(self.lead, kind="stable")  # strings are in reading order, so equal leads stay sorted by document
        lead, doc = self.lead[order], self.doc[order]
        return np.unique(lead[1:][(lead[1:] == lead[:-1]) & (doc[1:] != doc[:-1])])

    def first_owner(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each different string first stands in the smallest document, and each string's number there."""
        order = np.lexsort((self.owner, self.digest))
        new = np.diff(self.digest[order], prepend=~self.digest[order[:1]]) != 0
        number = np.zeros(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        return order[new], number


def _pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _unpack(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _equal_strings(keys: np.ndarray) -> np.ndarray:
    """A label per row, equal for equal rows: multikey quicksort, where only ties look at the next key."""
    label, open_rows, used = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    for column in range(keys.shape[1]):
        order = np.lexsort((keys[open_rows, column], label[open_rows]))
        open_rows = open_rows[order]
        old, key = label[open_rows], keys[open_rows, column]
        new = np.ones(len(open_rows), bool)
        new[1:] = (old[1:] != old[:-1]) | (key[1:] != key[:-1])
        label[open_rows] = np.cumsum(new) + used
        used += len(open_rows) + 1
        tied = ~new | np.append(~new[1:], False)
        open_rows = open_rows[tied]
        if not len(open_rows):
            break
    return label


def _first_documents(text: np.ndarray, begin: np.ndarray, count: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every string in the given stretches, the smallest document holding it, in reading order."""
    which = np.repeat(np.arange(len(begin)), count)
    start = begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    eight = _words8(text)
    label = _equal_strings(np.stack([eight[start + i] for i in (*range(0, MATCH - 8, 8), MATCH - 8)], axis=1))
    _, label = np.unique(label, return_inverse=True)
    low = np.full(label.max(initial=-1) + 1, LAST)
    np.minimum.at(low, label, owner[which])
    return low[label]


def _splitters(docs: DataFrame, total: int, parts: int) -> np.ndarray:
    sample = docs.select("id", "text").sample(min(1.0, SAMPLE_BYTES / max(total, 1)), seed=1).toArrow()
    group = Group(sample)
    lead = np.sort(_words8(group.raw)[group.suffix].byteswap()) if len(group.suffix) else np.zeros(1, np.uint64)
    return np.unique(lead[(np.arange(1, parts) * len(lead)) // parts])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: bytes, removed bytes and runs, and a digest of what stays."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / GROUP_BYTES))
    splitters = _splitters(rows, total, parts)
    grouped = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).repartition(parts, "part")

    def leads(key, table):
        found = np.unique(Group(table).lead)
        cuts = np.searchsorted(found, np.array([2**64 * i // parts for i in range(1, parts)], np.uint64))
        pieces = [_pack(x) for x in np.split(found, cuts)]
        return pa.table({"bucket": pa.array(range(parts), pa.int32()), "part": pa.array([key[0].as_py()] * parts, pa.int32()), "leads": pa.array(pieces, pa.binary())})

    def shared_leads(table):
        each = [np.frombuffer(x, np.uint64) for x in table.column("leads").to_pylist()]
        values, counts = np.unique(np.concatenate(each), return_counts=True)
        kept = [_pack(x[found_in(x, values[counts > 1])[0]]) for x in each]
        return pa.table({"part": table.column("part"), "leads": pa.array(kept, pa.binary())})

    def strings(key, table, shared):
        group = Group(table)
        within = group.leads_of_several()
        first, _ = group.first_owner()
        first = first[found_in(group.lead[first], np.union1d(_unpack(shared, "leads", np.uint64), within))[0]]
        lead = _words8(group.raw)[group.suffix[first]].byteswap()
        order = np.lexsort((group.digest[first], lead))
        first, to = first[order], np.searchsorted(splitters, lead[order], "right")
        out = {"bucket": [], "part": [], "digest": [], "offset": [], "owner": [], "count": [], "text": []}
        for bucket in np.unique(to):
            mine = first[to == bucket]
            ends = group.start[mine] + group.count[mine] + MATCH - 1
            values = (int(bucket), key[0].as_py(), _pack(group.digest[mine]), _pack((group.suffix - group.start)[mine].astype(np.uint8)), _pack(group.owner[mine]), _pack(group.count[mine].astype(np.uint8)))
            for name, value in zip(out, (*values, b"".join(group.raw[a:b].tobytes() for a, b in zip(group.start[mine], ends, strict=True))), strict=True):
                out[name].append(value)
        return pa.table(out, schema=pa.schema([("bucket", pa.int32()), ("part", pa.int32()), *((n, pa.binary()) for n in ("digest", "offset", "owner", "count", "text"))]))

    def compare(table):
        digest, offset, owner, count = (_unpack(table, n, k) for n, k in (("digest", np.uint64), ("offset", np.uint8), ("owner", np.int64), ("count", np.uint8)))
        sizes = count.astype(np.int64) + MATCH - 1
        begin = np.cumsum(sizes) - sizes
        _, one, number = np.unique(digest, return_index=True, return_inverse=True)
        low = np.full(len(one), LAST)
        np.minimum.at(low, number, owner)
        every = (np.uint64(1) << count.astype(np.uint64)) - np.uint64(1)
        gone = np.where(low[number] < owner, every, np.uint64(0))
        # Different strings around equal leading bytes can still share some of their parts.
        text = _unpack(table, "text", np.uint8)
        eight, suffix = _words8(text), begin[one] + offset[one]
        _, back, times = np.unique(_lead_hash(eight[suffix], eight[suffix + 8]), return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(times[back] > 1)
        if len(mixed):
            some = one[mixed]
            firsts = _first_documents(text, begin[some], count[some].astype(np.int64), low[mixed])
            place = np.full(len(one), -1)
            place[mixed] = np.cumsum(count[some].astype(np.int64)) - count[some]
            rows_ = np.flatnonzero(place[number] >= 0)
            for bit in range(WINDOW):
                rows_ = rows_[count[rows_] > bit]
                earlier = firsts[place[number[rows_]] + bit] < owner[rows_]
                gone[rows_[earlier]] |= np.uint64(1) << np.uint64(bit)
        cuts = np.cumsum([len(x) // 8 for x in table.column("digest").to_pylist()])[:-1]
        kept = [(_pack(d[g > 0]), _pack(g[g > 0])) for d, g in zip(np.split(digest, cuts), np.split(gone, cuts), strict=True)]
        return pa.table({"part": table.column("part"), "digest": pa.array([d for d, _ in kept], pa.binary()), "gone": pa.array([g for _, g in kept], pa.binary())})

    def cut(key, table, answers):
        group = Group(table)
        digest, gone = _unpack(answers, "digest", np.uint64), _unpack(answers, "gone", np.uint64)
        order = np.argsort(digest)
        known, at = found_in(group.digest, digest[order])
        bits = np.where(known, gone[order][at] if len(gone) else 0, 0).astype(np.uint64)
        first, number = group.first_owner()
        later = group.owner > group.owner[first][number] if len(first) else np.zeros(0, bool)
        bits[later] = ~np.uint64(0)
        change = np.zeros(len(group.raw) + 1, np.int32)
        for bit in range(WINDOW):
            start = group.start[(group.count > bit) & ((bits >> np.uint64(bit)) & np.uint64(1) > 0)] + bit
            change[start] += 1  # no start occurs twice
            change[start + MATCH] -= 1
        removed = np.cumsum(change[:-1]) > 0
        out = []
        for a, b in zip(group.offsets[:-1], group.offsets[1:], strict=True):
            mine = removed[a:b]
            kept = group.raw[a:b][~mine].tobytes()
            out.append((b - a, int(mine.sum()), int(np.count_nonzero(np.diff(mine.astype(np.int8), prepend=0) == 1)), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out, strict=True))
        return pa.table({"id": table.column("id"), **{n: pa.array(c) for n, c in zip(("n_bytes", "n_removed", "n_spans", "kept_sha256"), columns, strict=True)}})

    by_part = grouped.groupBy("part")
    candidates = by_part.applyInArrow(leads, "bucket int, part int, leads binary").groupBy("bucket").applyInArrow(shared_leads, "part int, leads binary")
    sent = by_part.cogroup(candidates.groupBy("part")).applyInArrow(strings, "bucket int, part int, digest binary, offset binary, owner binary, count binary, text binary")
    answers = sent.groupBy("bucket").applyInArrow(compare, "part int, digest binary, gone binary")
    result = by_part.cogroup(answers.groupBy("part")).applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return result.select(F.when(F.col("id") != LAST, F.col("id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
