"""Binary fuse filters: compact, static answers to "may this key be in the set?".

A key maps to one slot in each of three consecutive segments of a byte array,
and the XOR of the three bytes equals the key's fingerprint. A filter takes
about nine bits a key, never misses a member, and wrongly admits one other key
in 256. Slots are settled in waves: every wave takes, with numpy, all keys that
are alone in some slot.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from feedline.llm.words import mix
from feedline.sources.executor import ship_by_value

ship_by_value(__name__)


@dataclass
class FuseFilter:
    seed: int
    segment: int
    segments: int
    prints: np.ndarray

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """For each key, False only if it is surely not in the set."""
        slots, wanted = _place(keys, self.seed, self.segment, self.segments)
        return np.bitwise_xor.reduce(self.prints[slots], axis=0) == wanted


def _place(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(keys.astype(np.uint64) + np.uint64(seed))
    g = mix(h ^ np.uint64(0xA5A5A5A5))
    begin = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    low = np.uint64(segment - 1)
    slots = np.stack([(begin + np.uint64(k)) * np.uint64(segment) + ((g >> np.uint64(20 * k)) & low)
                      for k in range(3)]).astype(np.int64)
    return slots, (h & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """Build a filter over distinct 64-bit keys; a seed that does not work out is replaced."""
    n = max(len(keys), 2)
    segment = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 1 << 18)
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 100):
        slots, wanted = _place(keys, seed, segment, segments)
        order = _settle(slots, (segments + 2) * segment)
        if order is not None:
            prints = np.zeros((segments + 2) * segment, dtype=np.uint8)
            for settled, own in reversed(order):
                prints[own] = wanted[settled] ^ np.bitwise_xor.reduce(prints[slots[:, settled]], axis=0)
            return FuseFilter(seed, segment, segments, prints)
    raise ValueError("no seed settles these keys; are they distinct?")


def _settle(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of (keys, the slot each has to itself); None if some keys never stand alone."""
    n = slots.shape[1]
    uses = np.bincount(slots.ravel(), minlength=size)
    who = np.zeros(size, dtype=np.int64)
    for row in slots:
        np.bitwise_xor.at(who, row, np.arange(n))
    left, waves, alone = n, [], np.flatnonzero(uses == 1)
    while len(alone):
        settled, at = np.unique(who[alone], return_index=True)
        waves.append((settled, alone[at]))
        left -= len(settled)
        for row in slots[:, settled]:
            np.subtract.at(uses, row, 1)
            np.bitwise_xor.at(who, row, settled)
        touched = np.unique(slots[:, settled])
        alone = touched[uses[touched] == 1]
    return waves if not left else None
