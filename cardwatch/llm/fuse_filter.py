"""Static binary fuse filters: compact sets of 64-bit keys for membership tests.

A filter answers "maybe" for every key it was built from and for about one
in 256 other keys, at about nine bits a key. Each key owns three slots in
neighbouring segments of a byte array, whose XOR equals the key's 8-bit
fingerprint. Building peels keys off slots that only they use; all keys
that can be peeled at the same time are handled as one numpy step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_LOW = np.uint64(0xFFFFFFFF)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys scrambled by the 64-bit finalising steps of MurmurHash3."""
    with np.errstate(over="ignore"):
        h = keys.astype(np.uint64) + np.uint64(seed)
        h ^= h >> np.uint64(33)
        h *= np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(33)
        h *= np.uint64(0xC4CEB9FE1A85EC53)
        return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class FuseFilter:
    """An immutable filter; ``slots`` is its byte array."""

    seed: int
    segment: int
    slots: bytes

    @staticmethod
    def _places(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
        """The three slots of each mixed key, one row each."""
        mask = np.uint64(segment - 1)
        first = ((h >> np.uint64(32)) * np.uint64((segments - 2) * segment)) >> np.uint64(32)
        second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * segment)) ^ (h & mask)
        return np.stack([first, second, third]).astype(np.int64)

    @staticmethod
    def _marks(h: np.ndarray) -> np.ndarray:
        return ((h ^ (h >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """A filter of the distinct ``keys`` (signed or unsigned 64-bit)."""
        keys = np.unique(np.asarray(keys).astype(np.int64).view(np.uint64))
        n = len(keys)
        if n == 0:
            return cls(0, 4, b"")
        segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
        spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
        seed = 0
        while True:
            segments = max(3, math.ceil(n * spare / segment))
            h = _mixed(keys, seed)
            order = cls._peel(cls._places(h, segment, segments), segment * segments)
            if order is not None:
                return cls(seed, segment, cls._fill(h, order, segment, segments))
            seed += 1
            spare *= 1.02

    @staticmethod
    def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Rounds of (key numbers, slots they alone used); None if keys remain."""
        n = places.shape[1]
        users = np.bincount(places.ravel(), minlength=size)
        who = np.zeros(size, dtype=np.int64)  # XOR of the key numbers that use a slot
        for row in places:
            np.bitwise_xor.at(who, row, np.arange(n))
        rounds, left = [], n
        slots = np.flatnonzero(users == 1)
        while len(slots):
            peeled, first = np.unique(who[slots], return_index=True)
            rounds.append((peeled, slots[first]))
            left -= len(peeled)
            touched = places[:, peeled]
            for row in touched:
                np.subtract.at(users, row, 1)
                np.bitwise_xor.at(who, row, peeled)
            slots = np.unique(touched)
            slots = slots[users[slots] == 1]
        return rounds if left == 0 else None

    @classmethod
    def _fill(cls, h: np.ndarray, rounds: list[tuple[np.ndarray, np.ndarray]], segment: int, segments: int) -> bytes:
        table = np.zeros(segment * segments, dtype=np.uint8)
        places, marks = cls._places(h, segment, segments), cls._marks(h)
        for peeled, slots in reversed(rounds):
            a, b, c = places[:, peeled]
            table[slots] = 0
            table[slots] = marks[peeled] ^ table[a] ^ table[b] ^ table[c]
        return table.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """For each key, False only if it is certainly not in the set."""
        keys = np.asarray(keys).astype(np.int64).view(np.uint64)
        if not self.slots:
            return np.zeros(len(keys), dtype=bool)
        table = np.frombuffer(self.slots, dtype=np.uint8)
        h = _mixed(keys, self.seed)
        a, b, c = self._places(h, self.segment, len(table) // self.segment)
        return self._marks(h) == table[a] ^ table[b] ^ table[c]
