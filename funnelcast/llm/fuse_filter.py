"""Static binary-fuse filters over 64-bit keys, built and asked a whole array at a time.

A filter holds one byte for about 0.9 keys.  A key's three slots lie in three
neighbouring segments, and their bytes xor to the key's fingerprint.  A key of
the set is always found; any other key is found once in 256 times.
"""

from __future__ import annotations

import struct

import numpy as np

from funnelcast.llm.words import mixed

_HEAD = struct.Struct("<QQQ")


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, and its fingerprint."""
    h = mixed(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    inner = mixed(h)
    mask = np.uint64(segment - 1)
    at = np.stack([(first + j) * segment + ((inner >> np.uint64(20 * j)) & mask).astype(np.int64) for j in range(3)], axis=1)
    return at, (h ^ (h >> np.uint64(8))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of keys."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 1)
    segment = 1 << min(18, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    seed = 1
    while (table := _fill(keys, seed, segment, segments)) is None:
        seed += 1
        segments += seed % 4 == 0
    return _HEAD.pack(seed, segment, segments) + table.tobytes()


def _fill(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray | None:
    """Take away, round by round, all keys that have a slot of their own; then set these slots in reverse."""
    at, print_ = _slots(keys, seed, segment, segments)
    size = (segments + 2) * segment
    count = np.bincount(at.ravel(), minlength=size)
    owner = np.zeros(size, dtype=np.int64)  # xor of the numbers of the keys at each slot
    for j in range(3):
        np.bitwise_xor.at(owner, at[:, j], np.arange(len(keys)))
    rounds, left = [], len(keys)
    alone = np.flatnonzero(count == 1)
    while len(alone):
        gone, which = np.unique(owner[alone], return_index=True)
        rounds.append((gone, alone[which]))
        left -= len(gone)
        touched = at[gone].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(owner, touched, np.repeat(gone, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    if left:
        return None
    table = np.zeros(size, dtype=np.uint8)
    for gone, slot in reversed(rounds):
        table[slot] = 0
        table[slot] = print_[gone] ^ np.bitwise_xor.reduce(table[at[gone]], axis=1)
    return table


def contains(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter's set; never False for one that is."""
    seed, segment, segments = _HEAD.unpack_from(filter_)
    table = np.frombuffer(filter_, dtype=np.uint8, offset=_HEAD.size)
    at, print_ = _slots(keys.astype(np.uint64), seed, segment, segments)
    return np.bitwise_xor.reduce(table[at], axis=1) == print_
