"""Counts of word runs as a weighted acyclic automaton.

Each state but the first is reached by one run of words, and its weight is how often that run
occurs. States lie in levels by length, sorted by their run, and each names the state that it
follows and the word that leads to it. Runs with a common start share its states, so an
automaton is much smaller than a table of the runs."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
import zstandard


def prefix_ranges(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal ranges of hashes holds the runs that start with these words,
    given by their hashes. A run of one word has 0 for the second."""
    mixed = (first + second * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


@dataclass
class Level:
    """States reached by runs of one length: the place of the state before, the last word's
    number, and the weight."""

    before: np.ndarray
    word: np.ndarray
    weight: np.ndarray

    def keys(self) -> np.ndarray:
        return self.before << 32 | self.word


@dataclass
class PhraseCounts:
    """An automaton over ``words``, which are sorted."""

    words: list[bytes]
    levels: list[Level]

    @classmethod
    def of(cls, tokens: np.ndarray, words: Sequence[bytes], longest: int) -> PhraseCounts:
        """Counts of all runs of up to ``longest`` words. ``tokens`` are numbers of ``words``,
        which may come in any order, with -1 wherever a run must end."""
        order = sorted(range(len(words)), key=words.__getitem__)
        rank = np.empty(len(words) + 1, np.int64)
        rank[order], rank[-1] = np.arange(len(words)), -1
        tokens, levels = rank[tokens], []
        at, state = np.arange(len(tokens)), np.zeros(len(tokens), np.int64)  # ends of runs, and where these lead
        for _ in range(longest):
            inside = tokens[at] >= 0
            at, state = at[inside], state[inside]
            keys, state, weight = np.unique(state << 32 | tokens[at], return_inverse=True, return_counts=True)
            levels.append(Level(keys >> 32, keys & 0xFFFFFFFF, weight))
            inside = at + 1 < len(tokens)
            at, state = at[inside] + 1, state[inside]
        return cls([words[k] for k in order], levels)

    @classmethod
    def union(cls, parts: list[PhraseCounts]) -> PhraseCounts:
        """One automaton with the runs of all ``parts``, and the sums of their weights."""
        words = sorted(set().union(*(p.words for p in parts)))
        rank = {w: k for k, w in enumerate(words)}
        ranks = [np.fromiter(map(rank.__getitem__, p.words), np.int64, len(p.words)) for p in parts]
        levels, moved = [], [np.zeros(1, np.int64)] * len(parts)
        for level in zip(*(p.levels for p in parts), strict=True):
            keys = [m[x.before] << 32 | r[x.word] for m, r, x in zip(moved, ranks, level, strict=True)]
            merged, state = np.unique(np.concatenate(keys), return_inverse=True)
            weight = np.zeros(len(merged), np.int64)
            np.add.at(weight, state, np.concatenate([x.weight for x in level]))
            levels.append(Level(merged >> 32, merged & 0xFFFFFFFF, weight))
            moved = np.split(state, np.cumsum([len(k) for k in keys])[:-1])
        return cls(words, levels)

    def size(self) -> int:
        return sum(len(x.word) for x in self.levels)

    def _chosen(self, states: list[np.ndarray], levels: list[Level]) -> PhraseCounts:
        """The automaton of some sorted ``states`` of each level, without unused words."""
        used = np.unique(np.concatenate([x.word[s] for x, s in zip(levels, states, strict=True)]))
        before = [np.zeros(1, np.int64), *states]
        kept = [Level(np.searchsorted(b, x.before[s]), np.searchsorted(used, x.word[s]), x.weight[s]) for b, x, s in zip(before, levels, states, strict=False)]
        return PhraseCounts([self.words[k] for k in used.tolist()], kept)

    def by_prefix(self, ranges: int) -> Iterator[tuple[int, PhraseCounts]]:
        """An automaton for each range of first words, see :func:`prefix_ranges`. A word on the
        way to runs of a range has no weight there, unless it lies in the range itself."""
        hashes = word_hashes(self.words)
        first = self.levels[0]
        places = [prefix_ranges(hashes[first.word], np.zeros(len(first.word), np.uint64), ranges)]
        if len(self.levels) > 1:
            second = self.levels[1]
            places.append(prefix_ranges(hashes[first.word[second.before]], hashes[second.word], ranges))
        for level in self.levels[2:]:
            places.append(places[-1][level.before])
        orders = [np.argsort(p, kind="stable") for p in places]
        ends = [np.searchsorted(p[o], np.arange(ranges + 1)) for p, o in zip(places, orders, strict=True)]
        for k in range(ranges):
            states = [o[e[k] : e[k + 1]] for o, e in zip(orders, ends, strict=True)]
            if not any(map(len, states)):
                continue
            passed = [self.levels[1].before[states[1]]] if len(states) > 1 else []
            states[0] = np.unique(np.concatenate([states[0], *passed]))
            part = self._chosen(states, self.levels)
            part.levels[0].weight[places[0][states[0]] != k] = 0
            yield k, part

    def frequent(self, least: int) -> PhraseCounts:
        """The automaton of the runs that occur ``least`` times or more."""
        states, needed = [], np.zeros(0, np.int64)
        for level in reversed(self.levels):
            chosen = level.weight >= least
            chosen[needed] = True
            states.append(np.flatnonzero(chosen))
            needed = level.before[states[-1]]
        return self._chosen(states[::-1], self.levels)

    def runs(self, least: int) -> Iterator[tuple[list[bytes], int]]:
        """Each run of two words or more that occurs ``least`` times or more, with its count."""
        for depth in range(1, len(self.levels)):
            for k in np.flatnonzero(self.levels[depth].weight >= least).tolist():
                run, state = [], k
                for level in self.levels[depth::-1]:
                    run.append(self.words[level.word[state]])
                    state = level.before[state]
                yield run[::-1], int(self.levels[depth].weight[k])

    def count(self, run: Sequence[bytes]) -> int:
        """How often a run occurs, found by following its words."""
        state = 0
        for level, word in zip(self.levels, run, strict=False):
            number = bisect_left(self.words, word)
            if number == len(self.words) or self.words[number] != word:
                return 0
            start, stop = np.searchsorted(level.before, [state, state + 1])
            state = start + int(np.searchsorted(level.word[start:stop], number))
            if state == stop or level.word[state] != number:
                return 0
        return int(level.weight[state])

    def pack(self) -> bytes:
        """The automaton as bytes. Numbers are split into planes, which compress well."""
        arrays = [a for x in self.levels for a in (np.diff(x.before, prepend=0), x.word, x.weight)]
        planes = [np.ascontiguousarray(a.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes() for a in arrays]
        words = b"\n".join(self.words)
        sizes = np.array([len(words), *(len(x.word) for x in self.levels)], "<i8").tobytes()
        return len(self.levels).to_bytes(1, "little") + sizes + zstandard.ZstdCompressor(level=1).compress(b"".join([words, *planes]))

    @classmethod
    def unpack(cls, packed: bytes) -> PhraseCounts:
        start = 1 + 8 * (packed[0] + 1)
        length, *sizes = np.frombuffer(packed[1:start], "<i8").tolist()
        raw = zstandard.ZstdDecompressor().decompress(packed[start:])
        words, at, levels = raw[:length].split(b"\n") if length or any(sizes) else [], length, []
        for size in sizes:
            arrays = []
            for _ in range(3):
                planes = np.frombuffer(raw, np.uint8, 8 * size, at).reshape(8, size)
                arrays.append(np.ascontiguousarray(planes.T).view("<i8").ravel())
                at += 8 * size
            levels.append(Level(np.cumsum(arrays[0]), arrays[1], arrays[2]))
        return cls(words, levels)
