"""Re-Pair grammar compression of token ids, with random access.

Frequent pairs of neighbouring ids are replaced by a new id (a nonterminal) that stands for the
pair, again and again; later rounds pair up nonterminals. The grammar keeps how many ids each
symbol expands to, so any range of the original ids can be spelled out from the symbols that
cover it alone."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair must occur this often in a shard to become a rule.
MIN_PAIRS = 12
#: Rounds end when one shortens the sequence by less than this share.
MIN_GAIN = 0.03
BINS = 1 << 20


@dataclass
class Grammar:
    """``symbols`` spell the ids: those below ``first`` are ids, ``first + i`` is rule ``i``."""

    first: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def _spelled(self, symbols: np.ndarray) -> np.ndarray:
        while (rules := symbols >= self.first).any():
            at = np.cumsum(1 + rules) - 1 - rules
            out = np.empty(len(symbols) + int(rules.sum()), np.int64)
            out[at[~rules]] = symbols[~rules]
            out[at[rules]] = self.left[symbols[rules] - self.first]
            out[at[rules] + 1] = self.right[symbols[rules] - self.first]
            symbols = out
        return symbols

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids ``[start, end)``, all by default, from the symbols that cover them."""
        if end is None:
            return self._spelled(self.symbols.astype(np.int64))
        is_rule = self.symbols >= self.first
        sizes = np.ones(len(self.symbols), np.int64)
        sizes[is_rule] = self.lengths[self.symbols[is_rule] - self.first]
        ends = np.cumsum(sizes)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
        before = int(ends[a - 1]) if a else 0
        return self._spelled(self.symbols[a:b].astype(np.int64))[start - before : end - before]

    def packed(self) -> dict[str, bytes]:
        """The parts as bytes, 16 bits a symbol where that is enough."""
        kind = "<u2" if self.first + len(self.left) <= 1 << 16 else "<u4"
        rules = np.concatenate([self.left, self.right]).astype(kind).tobytes()
        return {"rules": rules, "lengths": self.lengths.astype("<u4").tobytes(), "symbols": self.symbols.astype(kind).tobytes()}

    @classmethod
    def unpacked(cls, first: int, rules: bytes, lengths: bytes, symbols: bytes) -> Grammar:
        sizes = np.frombuffer(lengths, "<u4").astype(np.int64)
        kind = "<u2" if first + len(sizes) <= 1 << 16 else "<u4"
        pairs = np.frombuffer(rules, kind).astype(np.int64)
        return cls(first, pairs[: len(sizes)], pairs[len(sizes) :], sizes, np.frombuffer(symbols, kind))


def _bins(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def _frequent_pairs(pairs: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that occur often, sorted, at most ``room`` of them and the most frequent ones, and
    for every place in ``pairs`` the number of the only one that can stand there.

    Bins of hashed pairs leave out most rare pairs before the rest is counted exactly. Of frequent
    pairs in one bin the last is found now, the others in later rounds."""
    bins = _bins(pairs)
    often = pairs[np.bincount(bins, minlength=BINS)[bins] >= MIN_PAIRS]
    found, counts = np.unique(often, return_counts=True)
    found, counts = found[counts >= MIN_PAIRS], counts[counts >= MIN_PAIRS]
    if len(found) > room:
        found = np.sort(found[np.argsort(-counts, kind="stable")[:room]])
    number = np.zeros(BINS, np.int32)
    number[_bins(found)] = np.arange(len(found))
    return found, number[bins]


def compress(ids: np.ndarray, first: int, room: int | None = None) -> Grammar:
    """The grammar of ``ids``, all below ``first``. ``room``: rules at most, by default as many
    as leave symbols at 16 bits."""
    room = max((1 << 16) - first, 0) if room is None else room
    symbols = ids.astype(np.int64)
    left, right, sizes = (np.zeros(0, np.int64) for _ in range(3))
    while len(symbols) > 1 and len(left) < room:
        pairs = symbols[:-1] << 32 | symbols[1:]
        found, at = _frequent_pairs(pairs, (room - len(left) + 1) // 2)
        if not len(found):
            break
        hit = found[at] == pairs
        place = np.arange(len(hit))
        start = np.maximum.accumulate(np.where(hit, 0, place + 1))
        taken = np.flatnonzero(hit & ((place - start) % 2 == 0))
        used, rule = np.unique(at[taken], return_inverse=True)
        a, b = found[used] >> 32, found[used] & 0xFFFFFFFF
        known = np.concatenate([np.ones(first, np.int64), sizes])
        before = len(symbols)
        symbols[taken] = first + len(left) + rule
        symbols = np.delete(symbols, taken + 1)
        left, right, sizes = np.append(left, a), np.append(right, b), np.append(sizes, known[a] + known[b])
        if before - len(symbols) < MIN_GAIN * before:
            break
    return Grammar(first, left, right, sizes, symbols)
