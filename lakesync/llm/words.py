"""Words of many texts at once: lower-cased runs of letters and digits, hashed with numpy.

A word is a run of ``a-z``, ``0-9`` and non-ASCII characters after lower-casing ``A-Z``; every
UTF-8 byte above 127 belongs to a word, so whole batches are cut on bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text handled at once; a longer single text is one slice

_LOWER = np.zeros(256, np.uint8)
_LOWER[48:58] = np.arange(48, 58)
_LOWER[97:123] = np.arange(97, 123)
_LOWER[65:91] = np.arange(97, 123)
_LOWER[128:] = np.arange(128, 256)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``n`` of each."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of xor-shifts and odd multipliers)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece have about ``limit`` bytes (at least one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        start = 0
        while start < batch.num_rows:
            end = max(int(np.searchsorted(ends, ends[start] + limit, "right")) - 1, start + 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words in reading order: hash, first byte, end byte and text number; ``per_text`` counts them."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    per_text: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each text's first word, with the total at the end."""
        return np.concatenate([[0], np.cumsum(self.per_text)])


def words_of(texts: pa.Array) -> Words:
    raw, offsets = text_bytes(texts)
    low = _LOWER[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = low != 0
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(raw))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word must not run on into the next text
    starts_here[joined] = True
    ends_here[joined] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    up, down = _powers(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(low * up, out=total[1:], dtype=np.uint64)
    hashes = mix((total[ends] - total[starts]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)
    first = np.searchsorted(starts, offsets)
    per_text = np.diff(first)
    return Words(hashes, starts, ends, np.repeat(np.arange(len(per_text)), per_text), per_text, raw, offsets)


def found_in(values: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is among the sorted keys, and its index there."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[at] == values, at
