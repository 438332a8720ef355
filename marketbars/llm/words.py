"""Word and shingle hashes of whole Arrow text columns, computed with numpy and no loop over words.

A word's hash is a polynomial in its bytes modulo 2^64.  Prefix sums over the
column's bytes give the polynomial of every word at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19  # numpy's temporary arrays take about 40 bytes for each of these
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_rng = np.random.default_rng(20240501)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _rng.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def byte_table(is_word: np.ndarray) -> np.ndarray:
    """One code per byte value, 0 for separators; A-Z get the codes of a-z."""
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    return np.where(is_word, codes, np.uint64(0))


_blank = np.zeros(256, bool)
_blank[[32, *range(9, 14)]] = True
BETWEEN_BLANKS = byte_table(~_blank)  # words are whatever stands between blanks
_letters = np.zeros(256, bool)
_letters[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LETTERS_AND_DIGITS = byte_table(_letters)  # punctuation separates words too


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(step: int, n: int) -> np.ndarray:
    """step^0, step^1, ... step^(n-1) modulo 2^64."""
    if step not in _powers or len(_powers[step]) < n:
        steps = np.full(max(n, PIECE_BYTES), step, np.uint64)
        steps[0] = 1
        _powers[step] = np.multiply.accumulate(steps)
    return _powers[step][:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes of the column, where each text begins, with the end of the last); null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def by_size(column: pa.Array | pa.ChunkedArray, most: int = 2 * PIECE_BYTES) -> Iterator[pa.Array]:
    """The column in slices of about `most` bytes of text, or of one longer text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + most, "right")))
        yield column.slice(lo, hi - lo)
        lo = hi


def _words_of_piece(data: np.ndarray, breaks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first byte) of each word in `data`; no word goes across a break."""
    codes = table[data]
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = breaks[(breaks > 0) & (breaks < len(data))]
    first[cuts] |= inside[cuts]
    last[cuts - 1] |= inside[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    total = np.cumsum(codes * _power(_BASE, len(data)), dtype=np.uint64)
    before = np.where(begin > 0, total[begin - 1], np.uint64(0)) if len(begin) else total[:0]
    inverse = pow(_BASE, -1, 2**64)
    return mixed((total[end] - before) * _power(inverse, len(data))[begin]), begin


def word_hashes(column: pa.Array | pa.ChunkedArray, table: np.ndarray = BETWEEN_BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, where each text's words begin, with the end of the last text's)."""
    data, at = text_bytes(column)
    hashes, starts, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + PIECE_BYTES, len(data))
        if hi < len(data):  # end the piece where a text ends or else after a separator
            ends = at[np.searchsorted(at, lo, "right") : np.searchsorted(at, hi, "right")]
            if len(ends):
                hi = int(ends[-1])
            else:
                while hi < len(data) and not (gap := np.flatnonzero(table[data[hi : hi + 4096]] == 0)).size:
                    hi += 4096
                hi = min(len(data), hi + int(gap[0]) + 1 if hi < len(data) else len(data))
                hi = min(hi, int(at[np.searchsorted(at, lo, "right")]))
        h, begin = _words_of_piece(data[lo:hi], at[np.searchsorted(at, lo) : np.searchsorted(at, hi)] - lo, table)
        hashes.append(h)
        starts.append(begin + lo)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """For each text its distinct five-word shingles as sorted 64-bit hashes.

    Fewer than five words make one shingle of them all; no word makes none.
    """
    for part in by_size(column):
        yield from _shingle_sets(part)


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    words, at = word_hashes(column)
    runs = np.zeros(0, np.uint64)
    if len(words) >= SHINGLE_WORDS:
        n = len(words) - SHINGLE_WORDS + 1
        runs = np.zeros(n, np.uint64)
        for place in range(SHINGLE_WORDS):
            runs += words[place : place + n] * _PLACE_CODES[place]
        runs = mixed(runs).view(np.int64)
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        if hi - lo >= SHINGLE_WORDS:
            yield np.unique(runs[lo : hi - SHINGLE_WORDS + 1])
        elif hi > lo:
            terms = np.append(words[lo:hi], np.uint64(hi - lo)) * np.append(_PLACE_CODES[: hi - lo], _PLACE_CODES[-1])
            yield mixed(terms.sum(dtype=np.uint64, keepdims=True)).view(np.int64)
        else:
            yield np.zeros(0, np.int64)
