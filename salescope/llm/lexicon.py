"""A minimal acyclic transducer that maps words to their token ids.

Words that end alike share the states of their common suffix, so a lexicon of many inflected
words stays small. Every edge carries the number of words that sort before those behind it;
the sum along a word's path is the word's position in the sorted lexicon, and its token ids lie
at that position of one id array. The automaton is a flat file of integer sections that all
Python workers of an executor memory-map."""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from collections.abc import Mapping
from itertools import groupby

import numpy as np
from pyspark import SparkContext, SparkFiles

#: Longer words are left out: they are rare, and the build recurses once per byte.
MAX_WORD_BYTES = 64


def compiled(words: Mapping[bytes, bytes]) -> bytes:
    """The lexicon file for ``words``: word to its token ids as little-endian 32-bit integers."""
    known = sorted(w for w in words if 0 < len(w) <= MAX_WORD_BYTES)
    states: dict[tuple, int] = {}
    sizes: list[int] = []

    def state(group: list[bytes], depth: int) -> int:
        """The state that accepts what follows the first ``depth`` bytes of the words."""
        final = bool(group) and len(group[0]) == depth
        longer = group[1:] if final else group
        edges = tuple((b, state(list(ws), depth + 1)) for b, ws in groupby(longer, lambda w: w[depth]))
        key = (final, edges)
        if key not in states:
            states[key] = len(sizes)
            sizes.append(final + sum(sizes[target] for _, target in edges))
        return states[key]

    root = state(known, 0)
    first, labels, targets, skips, finals = [0], bytearray(), [], [], bytearray()
    for final, edges in states:
        before = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            skips.append(before)
            before += sizes[target]
        finals.append(final)
        first.append(len(targets))
    outputs = [words[w] for w in known]
    ends = np.cumsum([0, *map(len, outputs)])
    ints = [np.asarray(x, np.int32).tobytes() for x in (first, targets, skips, ends)]
    parts = [*ints, bytes(labels), bytes(finals), b"".join(outputs)]
    header = np.asarray([root, *map(len, parts)], np.int64).tobytes()
    return header + b"".join(parts)


class Lexicon:
    """Looks words up in a memory-mapped lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        root, *lengths = np.frombuffer(self._map, np.int64, 8).tolist()
        at = 64 + np.cumsum([0, *lengths])
        view = memoryview(self._map)
        self._root = root
        self._first, self._targets, self._skips, self._ends = (view[a:b].cast("i") for a, b in zip(at[:4], at[1:5]))
        self._labels, self._finals, self._outputs = int(at[4]), int(at[5]), int(at[6])

    def get(self, word: bytes) -> bytes | None:
        """The token ids of ``word``, or None if the lexicon lacks it."""
        state, position, labels = self._root, 0, self._labels
        for i in range(len(word)):
            edge = self._map.find(word[i : i + 1], labels + self._first[state], labels + self._first[state + 1]) - labels
            if edge < 0:
                return None
            position += self._skips[edge]
            state = self._targets[edge]
        if not self._map[self._finals + state]:
            return None
        return self._map[self._outputs + self._ends[position] : self._outputs + self._ends[position + 1]]


def shipped(context: SparkContext, lexicon: bytes) -> str:
    """Give the lexicon to every executor, also to those that start later; returns the name
    under which :func:`opened` finds it in a task."""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), name)
    with open(path, "wb") as file:
        file.write(lexicon)
    context.addFile(path)
    return name


def opened(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))
