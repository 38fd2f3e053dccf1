"""Search, sharding and token alignment against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakesync.llm import lexical_search, token_alignment
from lakesync.llm.lexical_search import search_documents
from lakesync.llm.shard_tree import Shard, even_tree, place_documents, shard_of, with_own_region, write_shards
from lakesync.llm.token_alignment import align_documents, alignment_report, default_files

SCHEMA = "doc_id long, text string"
WIDE = f"{SCHEMA}, id long, term string, n long, row long, shard int, block long, item_id string, item int, score string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _texts(seed: int, n: int) -> list[tuple[int | None, str | None]]:
    """Texts over few words, with copies, odd characters, and empty and null texts."""
    rng = random.Random(seed)
    words = [f"w{int(rng.expovariate(0.05))}" for _ in range(400)] + ["Été", "日本語", "naïve", "x²"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 60)))) for i in range(n)]
    long = " ".join(rng.choice(words) for _ in range(5000))
    return [*rows, (n, rows[3][1]), (n + 1, rows[3][1]), (n + 2, ""), (n + 3, None), (n + 4, long), (n + 5, "?! --"), (None, rows[4][1]), (7, rows[4][1])]


def _terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _ranked(docs, queries, k):
    found = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    frequency = Counter(t for _, c in found for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in frequency.items()}
    out = []
    for item, text in queries:
        scores = []
        for i, c in found:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if t in c)
            scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("postings", [50, 1_000_000])
def test_search_ranks_like_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 2)
    docs = _texts(1, 300)
    queries = [(f"q{i}", t) for i, (_, t) in enumerate(_texts(2, 30)[:30])] + [("copy", docs[3][1]), ("none", None), ("blank", "..."), ("new", "unheard of")]
    got = search_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id string, text string"), 5)
    assert sorted(map(tuple, got.collect()), key=str) == _ranked(docs, queries, 5)


def test_search_stops_before_the_lists_end():
    import numpy as np

    n = 10_000  # one term, falling impacts: the first positions settle the best documents
    segment = lexical_search.Segment(np.arange(n), np.zeros(n, np.int64), np.arange(n, 0, -1), n, 1)
    reads = []
    segment.list_doc = type("Counted", (), {"__getitem__": lambda self, at: reads.append(len(at)) or np.asarray(at)})()
    docs, _ = segment.best(np.array([0]), np.array([1]), 5)
    assert docs.tolist() == [0, 1, 2, 3, 4] and sum(reads) < 100


def test_large_query_sets_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "MAX_QUERY_CHARS", 1000)
    docs, queries = _texts(3, 50), [(f"q{i}", t) for i, (_, t) in enumerate(_texts(4, 30)[:20])]
    got = search_documents(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(queries, "item_id string, text string"), 3)
    assert sorted(map(tuple, got.collect()), key=str) == _ranked(docs, queries, 3)


def test_shards_hold_their_share_and_number_their_rows(spark):
    docs = _texts(5, 3000)
    tree = even_tree(24)
    rows = place_documents(spark.createDataFrame(docs, SCHEMA).repartition(5), tree, with_own_region(tree)).collect()
    held = Counter(r["shard"] for r in rows)
    assert len(rows) == len(docs) and set(held) == set(range(24)) and max(held.values()) < 2 * min(held.values())
    for shard, n in held.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {24} and len(docs) / 50 < len(moved) < len(docs) / 12
    texts = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in docs)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == texts


def test_weights_decide_shares_and_changes_stay_in_their_region(spark):
    tree = [Shard(0, "a", "a1", 1), Shard(1, "a", "a2", 3), Shard(2, "b", "b1", 2), Shard(3, "b", "b1", 2)]
    heavier = [*tree[:3], Shard(3, "b", "b1", 4)]
    ids = spark.range(20_000).select(shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), heavier).alias("new"))
    moves = Counter(map(tuple, ids.collect()))
    share = Counter()
    for (old, _), n in moves.items():
        share[old] += n / 20_000
    assert all(abs(share[s.number] - s.weight / 8) < 0.02 for s in tree)
    assert all(new in (old, 2, 3) for old, new in moves)  # only the region that grew takes documents
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [Shard(0, "a", "a", 0)])


def test_shards_written_to_folders_hold_every_row(spark, tmp_path):
    docs = spark.createDataFrame(_texts(6, 100), SCHEMA)
    write_shards(docs, even_tree(4, 2, 4), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.collect()))


def _aligned_groups(text: str) -> list[tuple[list[int], list[int]]]:
    import sentencepiece
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(default_files()[0])
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_files()[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(byte_of[c] for c in whole.id_to_token(i))) for i in whole.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return []
    ends = [{sum(len(t) for _, t in side[: n + 1]): n + 1 for n in range(len(side))} for side in (a, b)]
    groups, at = [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        now = ends[0][end], ends[1][end]
        groups.append(([i for i, _ in a[at[0] : now[0]]], [i for i, _ in b[at[1] : now[1]]]))
        at = now
    return groups


@pytest.mark.parametrize("frequent", [20, 1_000_000])
def test_alignment_matches_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", frequent)
    rng = random.Random(8)
    words = ["the", "unbelievable", "été", "日本語", "<s>", "<|endoftext|>", "aaaaaaaaaaaaaaaa", "\n\n", "  ", "x1234567", "👍🏽", "ß", "\t"]
    texts = [rng.choice(["", " "]).join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(40)]
    docs = [*enumerate(texts), (40, texts[0]), (41, ""), (42, None), (43, "a▁b"), (44, " " * 300 + "x"), (None, "the end")]
    groups = [_aligned_groups(t or "") for _, t in docs]
    links = [[(a, b) for x, y in found for a in x for b in y] for found in groups]
    count = Counter(pair for found in links for pair in set(found))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = []
    for (i, _), found, linked in zip(docs, groups, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        best = sum(count[pair] == most[pair[0]] for pair in linked)
        sizes = [sum(len(x[side]) for x in found) for side in (0, 1)]
        want.append((i, *sizes, len(found), len(linked), best, sum(count[pair] for pair in linked), hashlib.sha256(written.encode()).hexdigest() if written else ""))
    got = alignment_report(spark.createDataFrame(docs, SCHEMA).repartition(3), default_files())
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_aligned_tokens_can_be_read_back(spark):
    text = "An unbelievable été, twice.\n日本語 " * 30
    row = align_documents(spark.createDataFrame([(1, text)], SCHEMA), default_files(), tokens=True).first()
    groups, at = [], (0, 0)
    for a, b in zip(row["ends_a"], row["ends_b"], strict=True):
        groups.append((row["ids_a"][at[0] : a + 1], row["ids_b"][at[1] : b + 1]))
        at = a + 1, b + 1
    assert groups == _aligned_groups(text)


def test_empty_tables_and_clashing_columns(spark):
    odd = [(1, "a b", 1, "t", 1, 1, 1, 1, "i", 1, "s"), (1, "a b", 1, "t", 1, 1, 1, 1, "i", 1, "s"), (None,) * 11]
    tree, queries = even_tree(2), spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    for rows, n in (([], 0), (odd, 3)):
        docs = spark.createDataFrame(rows, WIDE)
        assert place_documents(docs, tree).count() == n
        assert alignment_report(docs, default_files()).count() == n
        assert search_documents(docs, queries).count() == min(n, 2)
        assert search_documents(docs, queries.limit(0)).count() == 0
