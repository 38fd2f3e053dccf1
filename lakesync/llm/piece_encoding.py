"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

Pieces are merged from an agenda, best score first and leftmost among equals. With dropout, each merge
that comes up is skipped with that chance, drawn anew for every occurrence of a word. The draws are
hashes of the seed, the document's id and the word's place in the text, so a run can be repeated
exactly. Without dropout the ids are those of the SentencePiece library.

Whatever the cuts, the ids decode to the exact text: characters outside the vocabulary, and the
block character that stands for a space, are written as bytes. Null and empty texts have no ids.
Repeated rows are encoded alike.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.words import found_in, mix, slices

SPACE = "▁"
LONG_WORD = 23  # characters; their at most 64 merges fit a bit mask, longer words are merged one at a time from a heap
CACHE_CUTS = 150_000  # a cut takes about 300 bytes
STEP_WORDS = 8_000  # merged together; their arrays fit into a processor's cache
NEVER = np.iinfo(np.int32).max


class PieceTable:
    """Pieces of a SentencePiece BPE model and the merges they allow; small enough to broadcast."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes_id = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes_id) != 256:
            raise ValueError("lossless encoding needs a model with byte pieces")
        plain = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in plain):
            raise ValueError("pieces that run over a space aren't supported")
        self.text = [b""] * len(ids)
        for piece, i in plain.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes_id.items():
            self.text[i] = bytes([byte])
        self.char_id = {" " if c == SPACE else c: i for c, i in plain.items() if len(c) == 1}
        order = {i: n for n, i in enumerate(sorted(plain.values(), key=lambda i: (-model.get_score(i), i)))}
        merges = sorted((plain[p[:cut]] << 32 | plain[p[cut:]], order[i]) for p, i in plain.items() for cut in range(1, len(p)) if p[:cut] in plain and p[cut:] in plain)
        self.pairs, self.ranks = np.array([pair for pair, _ in merges], np.uint64), np.array([rank for _, rank in merges], np.int32)
        self.ranked = np.array(list(order), np.int32)  # pieces from the best score down
        self.words = re.compile(r" *[^ ]+| +" if "\n" in self.char_id else r"\n| *[^ \n]+| +")

    @cached_property
    def char_table(self) -> np.ndarray:
        table = np.full(0x110000, -1, np.int32)
        table[[ord(c) for c in self.char_id]] = list(self.char_id.values())
        return table

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.text[i] for i in ids])[1:]


class Encoder:
    """Encodes words for one key; keeps the cuts it has made, up to a fixed number.

    A cut follows from its word and from which merges were skipped, counted as they come up. Only the
    skips are drawn for each occurrence: how many merges pass before the next one is skipped.
    """

    def __init__(self, table: PieceTable, key: int, dropout: float):
        self.table, self.key, self.dropout = table, mix(np.uint64([key])), dropout
        self.log_kept = math.log1p(-dropout) if dropout < 1 else -math.inf
        self._forget()

    def _forget(self) -> None:
        self.plain: dict[str, int] = {}  # word -> its cut without skips
        self.further: dict[int, int] = {}  # cut and the next skip -> cut
        self.words: list[str] = []
        self.ids: list[bytes] = []
        self.skipped = np.zeros(0, np.uint64)  # bit n: the merge that came up as number n
        self.after = np.zeros(0, np.int64)  # merges up to the last skip
        self.merges = np.zeros(0, np.int64)  # merges that come up in all

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair; never, if there is no such piece."""
        known, at = found_in((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64), self.table.pairs)
        return np.where(known & (left >= 0) & (right >= 0), self.table.ranks[at], NEVER)

    def _passed(self, occurrence: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """How many merges pass between two skips: a geometric draw from a hash."""
        chance = ((mix(occurrence + mix(draw + np.uint64(1))) >> np.uint64(11)).astype(np.float64) + 1) / 2**53
        return np.minimum(np.log(chance) / self.log_kept, 2**40).astype(np.int64)

    def _skips(self, occurrence: np.ndarray) -> Iterator[int]:
        """Numbers of the merges that one occurrence skips, in order."""
        at = -1
        for first in count(0, 64) if self.dropout else ():
            for passed in self._passed(occurrence, np.arange(first, first + 64, dtype=np.uint64)).tolist():
                at += passed + 1
                yield at

    def _merge_short(self, symbols: np.ndarray, starts: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge all words in step: in each round every word takes or skips the best merge of its agenda.

        Returns the symbols, which of them are left, and how many merges came up in each word.
        """
        n, merges = len(symbols), np.zeros(len(starts), np.int64)
        symbols = np.append(symbols, -1)  # place n stands for no neighbour
        after, before = np.minimum(np.arange(1, n + 2), n), np.arange(-1, n)
        after[starts[1:] - 1] = before[starts] = n
        agenda = self._candidates(symbols, symbols[after]).astype(np.int64) << 32 | np.arange(n + 1)
        none, left = np.int64(NEVER) << 32, np.ones(n, bool)
        while True:
            best = np.minimum.reduceat(agenda, starts)
            going = np.flatnonzero(best < none)
            if not len(going):
                return symbols[:n], left, merges
            best = best[going]
            skip = (skipped[going] >> merges[going].astype(np.uint64)) & np.uint64(1) == 1
            merges[going] += 1
            agenda[best[skip] & 0xFFFFFFFF] = none
            best = best[~skip]
            at = best & 0xFFFFFFFF
            gone = after[at]
            symbols[at], left[gone], agenda[gone] = self.table.ranked[best >> 32], False, none
            after[at] = after[gone]
            before[after[at]] = at
            fresh = np.concatenate([at, before[at]])
            agenda[fresh] = self._candidates(symbols[fresh], symbols[after[fresh]]).astype(np.int64) << 32 | fresh

    def _merge_long(self, symbols: np.ndarray, skips: Iterator[int]) -> tuple[np.ndarray, np.ndarray]:
        """Merge one long word from a heap of candidates."""
        n, rank_of, ranked = len(symbols), self.table.rank_of.get, self.table.ranked
        symbol, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []

        def propose(i: int, j: int) -> None:
            rank = rank_of(symbol[i] << 32 | symbol[j])  # characters that no piece holds are negative
            if rank is not None:
                heapq.heappush(agenda, (rank, i, symbol[i], symbol[j]))

        for i in range(n - 1):
            propose(i, i + 1)
        turn, skip = 0, next(skips, -1)
        while agenda:
            rank, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue
            turn += 1
            if turn - 1 == skip:
                skip = next(skips)
                continue
            symbol[i], symbol[j], after[i] = int(ranked[rank]), None, after[j]
            if after[i] < n:
                before[after[i]] = i
                propose(i, after[i])
            if before[i] >= 0:
                propose(before[i], i)
        kept = [i for i in range(n) if symbol[i] is not None]
        return np.array([symbol[i] for i in kept]), np.array(kept)

    def _add(self, words: list[str], skipped: np.ndarray, after: np.ndarray) -> range:
        """Make the cuts of short words with these skips; returns their numbers."""
        first, merges = len(self.ids), []
        for start in range(0, len(words), STEP_WORDS):
            some = words[start : start + STEP_WORDS]
            sizes = np.fromiter(map(len, some), np.int64, len(some))
            codes = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), np.uint32)
            starts = np.cumsum(sizes) - sizes
            symbols, left, turns = self._merge_short(self.table.char_table[codes], starts, skipped[start : start + STEP_WORDS])
            kept = np.flatnonzero(left)
            word = np.repeat(np.arange(len(some)), sizes)[kept]
            self.ids += self._pieces(some, symbols[kept], word, kept - starts[word])
            merges.append(turns)
        self.words += words
        self.skipped, self.after = np.append(self.skipped, skipped), np.append(self.after, after)
        self.merges = np.concatenate([self.merges, *merges])
        return range(first, len(self.ids))

    def _pieces(self, words: list[str], symbols: np.ndarray, word: np.ndarray, place: np.ndarray) -> list[bytes]:
        ids = symbols.astype(np.int32)
        ends = np.searchsorted(word, np.arange(len(words) + 1))
        odd = set(word[symbols < 0].tolist())
        raw, bounds = ids.tobytes(), (4 * ends).tolist()
        found = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
        for n in odd:  # characters that no piece holds
            out: list[int] = []
            for i in range(ends[n], ends[n + 1]):
                out += [int(ids[i])] if ids[i] >= 0 else [self.table.bytes_id[b] for b in words[n][place[i]].encode()]
            found[n] = np.array(out, np.int32).tobytes()
        return found

    def _skip_further(self, cuts: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """The cuts that skip one more merge each."""
        steps, which = np.unique(cuts << 6 | skip, return_inverse=True)
        fresh = np.array([s for s in steps.tolist() if s not in self.further], np.int64)
        if len(fresh):
            of, at = fresh >> 6, fresh & 63
            added = self._add([self.words[n] for n in of.tolist()], self.skipped[of] | np.uint64(1) << at.astype(np.uint64), at + 1)
            self.further.update(zip(fresh.tolist(), added, strict=True))
        return np.array([self.further[s] for s in steps.tolist()], np.int64)[which]

    def encode(self, words: list[str], occurrences: np.ndarray) -> list[bytes]:
        """Piece ids of every word; ``occurrences`` are the hashes that its skips are drawn from."""
        if len(self.ids) > CACHE_CUTS:
            self._forget()
        cuts = np.fromiter(map(self.plain.get, words, repeat(-1)), np.int64, len(words))
        unknown = [n for n in np.flatnonzero(cuts < 0).tolist() if len(words[n]) <= LONG_WORD]
        fresh = list(dict.fromkeys([words[n] for n in unknown]))
        self.plain.update(zip(fresh, self._add(fresh, np.zeros(len(fresh), np.uint64), np.zeros(len(fresh), np.int64)), strict=True))
        cuts[unknown] = [self.plain[words[n]] for n in unknown]
        going, draw = np.flatnonzero(cuts >= 0) if self.dropout else np.zeros(0, np.int64), 0
        while len(going):
            skip = self.after[cuts[going]] + self._passed(occurrences[going], np.uint64([draw]))
            more = skip < self.merges[cuts[going]]
            going, draw = going[more], draw + 1
            cuts[going] = self._skip_further(cuts[going], skip[more])
        found = list(map(self.ids.__getitem__, cuts.tolist())) if self.ids else [b""] * len(words)
        for n in np.flatnonzero(cuts < 0).tolist():
            codes = np.frombuffer(words[n].encode("utf-32-le", "surrogatepass"), np.uint32)
            symbols, place = self._merge_long(self.table.char_table[codes], self._skips(occurrences[n : n + 1]))
            found[n] = self._pieces([words[n]], symbols, np.zeros(len(symbols), np.int64), place)[0]
        return found


def _encode(texts: list[str], encoder: Encoder, keys: np.ndarray | None = None) -> list[np.ndarray]:
    """Piece ids of each text; ``keys`` tell the texts apart when skips are drawn."""
    keys = np.arange(len(texts)) if keys is None else keys
    cut = [encoder.table.words.findall(" " + t) if t else [] for t in texts]
    sizes = np.array([len(words) for words in cut], np.int64)
    ends = np.cumsum(sizes)
    place = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
    occurrences = mix(np.repeat(mix(keys.astype(np.uint64) + encoder.key), sizes) + place.astype(np.uint64))
    found = encoder.encode(list(chain.from_iterable(cut)), occurrences)
    return [np.frombuffer(b"".join(found[end - n : end]), np.int32) for n, end in zip(sizes.tolist(), ends.tolist(), strict=True)]


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    """Encode rows of doc_id, text and key; only a small part of a batch is held as words at a time."""
    for part in slices(batches, "text"):
        texts = part.column("text").to_pylist()
        ids = _encode(texts, encoder, part.column("key").to_numpy())
        sizes = np.array([len(x) for x in ids])
        same = [encoder.table.decode(x.tolist()) == t.encode() for x, t in zip(ids, texts, strict=True)]
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same), lists], ["doc_id", "n_pieces", "lossless", "piece_ids"])


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text, their number, and whether they decode to the same text."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceTable(model_file))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(F.col(id_col)).alias("key"))

    def encode(batches):
        return encode_batches(batches, Encoder(shared.value, seed % 2**64, dropout))

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, n_pieces long, lossless boolean, piece_ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids") -> DataFrame:
    """Add the decoded ``text`` to rows of piece ids (null ids: an empty text)."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    @F.pandas_udf("string")
    def decode(ids):
        return ids.map(lambda x: "" if x is None else shared.value.decode(list(x)).decode())

    return encoded.withColumn("text", decode(ids_col))
