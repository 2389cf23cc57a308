"""Vectorised hashing of the words of many texts at once.

The bytes of an Arrow string column are one buffer. A word's hash is a polynomial in its bytes
modulo 2**64, so all words of a batch are hashed with one multiplication by the powers of the
base and one segmented sum, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Texts are hashed in slices of about this many bytes; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _byte_codes(letters_only: bool) -> np.ndarray:
    """Per byte value its code in a word's polynomial, 0 for bytes that separate words; A-Z
    count as a-z."""
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    if letters_only:
        codes[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return codes


def _kinds() -> np.ndarray:
    """Per byte value the kind of its character: 0 white space, 1 small or accented letter, 2
    capital, 3 digit, and a kind of its own for each other ASCII character."""
    kinds = np.arange(4, 260, dtype=np.uint64)
    kinds[97:123] = kinds[128:] = 1
    kinds[65:91], kinds[48:58] = 2, 3
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    return kinds


_KINDS = _kinds()
_CODES = {only: _byte_codes(only) for only in (False, True)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset at which each text begins, with the
    end as last offset; null texts are empty."""
    texts = (texts if pa.types.is_large_string(texts.type) else texts.cast(pa.large_string())).fill_null("")
    _, starts, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges ``[first, end)`` of texts that hold about :data:`SLICE_BYTES` bytes each."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, end
        first = end


def _hashed_words(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    at = np.flatnonzero(begins)
    bounds = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    codes *= _powers_of(BASE, len(codes))
    return mixed(np.add.reduceat(codes, at) * _powers_of(INVERSE, len(codes))[at]), bounds


def word_hashes(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the 64-bit hash of every word in reading order, the words of text
    ``i`` being ``hashes[bounds[i]:bounds[i + 1]]``. Words are runs without ASCII white space;
    with ``letters_only`` ASCII punctuation separates words too."""
    data, offsets = text_bytes(texts)
    return _hashed_words(_CODES[letters_only][data], offsets)


def word_shapes(texts: pa.Array) -> np.ndarray:
    """A hash of every word's shape: its kinds of characters in order, a run of small
    letters counting as one, so that long and short words are alike."""
    data, offsets = text_bytes(texts)
    kinds = _KINDS[data]
    small = (kinds == 1) & (np.concatenate([[0], kinds[:-1]]) == 1)
    small[offsets[:-1][np.diff(offsets) > 0]] = False  # the text before ended
    kept = np.concatenate([[0], np.cumsum(~small)])[offsets]
    return _hashed_words(kinds[~small], kept)[0]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)`` of every run of ``size`` words within a text. A text with fewer
    words, but at least one, has its whole word sequence as its only shingle."""
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    if not len(words):
        return words, out
    powers = _powers_of(BASE, size + 1)
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs += padded[k : k + len(words)] * powers[k + 1]
    keep = np.ones(len(words), bool)
    ends = bounds[1:][n >= size]
    for k in range(1, size):
        keep[ends - k] = False
    for i in np.flatnonzero((n > 0) & (n < size)):
        a, b = bounds[i], bounds[i + 1]
        keep[a + 1 : b] = False
        runs[a] = np.add.reduce(words[a:b] * powers[1 : b - a + 1]) + np.uint64(b - a)
    return mixed(runs[keep]), out


def run_hashes(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash of every run of codes that begins at ``at`` and ends where a code is 0 or the next
    run begins."""
    if not len(at):
        return np.zeros(0, np.uint64)
    return mixed(np.add.reduceat(codes * _powers_of(BASE, len(codes)), at) * _powers_of(INVERSE, len(codes))[at])
