"""Order the suffixes of a text in two stages, and find those that begin alike.

Only suffixes that are smaller than the one after them are sorted directly.  All
others follow from a scan over the sorted ones, byte by byte: when a suffix is in
place, the one before it takes the next seat among those with its first byte.
"""

from __future__ import annotations

import numpy as np

WORD_BYTES = 8
# Strings that are copied out of the text at a time to sort them.
SORTED_STRINGS = 1 << 15


def sorted_suffixes(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions in the order of their suffixes, which holds for the first ``depth`` bytes at least."""
    text += b"\x00\xff"  # the last suffix that any scan needs is smaller than its successor
    data = np.frombuffer(text, np.uint8)
    changes = np.flatnonzero(data[1:] != data[:-1]).astype(np.int32)
    smaller = np.repeat(data[changes] < data[1:][changes], np.diff(changes, prepend=-1))
    needed = _with_successors(wanted, np.flatnonzero(smaller), len(smaller))
    padded = text + bytes(depth + WORD_BYTES)
    words = np.ndarray(len(text) + depth, ">u8", padded, strides=(1,))
    direct = _in_order(text, words, np.flatnonzero(smaller & needed), 0, depth)
    return _induced(data, direct, needed & ~smaller, wanted)


def _in_order(text: bytes, words: np.ndarray, starts: np.ndarray, at: int, depth: int) -> np.ndarray:
    """Positions in the order of their ``depth`` bytes, of which the first ``at`` are the same everywhere.

    ``words`` are the eight bytes from each position on, as numbers.
    """
    if len(starts) <= SORTED_STRINGS:
        return np.array(sorted(starts.tolist(), key=lambda start: text[start + at : start + depth]), np.int64)
    if at >= depth:
        return starts
    first = words[starts + at].astype(np.uint64)
    order = np.argsort(first, kind="stable")
    starts, first = starts[order], first[order]
    ends = np.append(np.flatnonzero(first[1:] != first[:-1]) + 1, len(first))
    parts, done = [], 0
    while done < len(starts):  # whole groups of one word, as many as may be sorted at a time
        fits, least = np.searchsorted(ends, [done + SORTED_STRINGS, done], side="right") - [1, 0]
        end = ends[max(fits, least)]
        parts.append(_in_order(text, words, starts[done:end], at + WORD_BYTES * (fits < least), depth))
        done = end
    return np.concatenate(parts)


def _with_successors(wanted: np.ndarray, smaller: np.ndarray, size: int) -> np.ndarray:
    """The wanted positions and what lies between each and the next one that is sorted directly."""
    starts = np.flatnonzero(wanted)
    ends = smaller[np.searchsorted(smaller, starts)]
    first = np.flatnonzero(np.diff(ends, prepend=-1))
    edges = np.zeros(size + 1, np.int8)
    edges[starts[first]] += 1
    edges[ends[first] + 1] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8).astype(bool)


def _induced(data: np.ndarray, direct: np.ndarray, larger: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Put the larger suffixes in place by a scan over the buckets of each first byte."""
    ordered, seats = [], [[] for _ in range(256)]
    edges = np.searchsorted(data[direct], np.arange(257))
    for byte in range(256):
        bucket, newest = [], np.concatenate(seats[byte]) if seats[byte] else direct[:0]
        while newest.size:  # a run of one byte gives further suffixes to its own bucket
            bucket.append(newest)
            before = newest[newest > 0] - 1
            newest = before[larger[before] & (data[before] == byte)]
        bucket = np.concatenate([*bucket, direct[edges[byte] : edges[byte + 1]]])
        ordered.append(bucket[bucket < len(wanted)])
        before = bucket[bucket > 0] - 1
        before = before[larger[before] & (data[before] > byte)]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        for value, part in zip(np.unique(first), np.split(before, np.flatnonzero(np.diff(np.sort(first))) + 1)):
            seats[value].append(part)
    found = np.concatenate(ordered)
    return found[wanted[found]]


def common_prefixes(text: bytes, ordered: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, ``depth`` at most, each suffix shares with the next in order."""
    padded = text + bytes(depth + WORD_BYTES)
    words = np.ndarray(len(padded) - WORD_BYTES + 1, "<u8", padded, strides=(1,))
    shared, alike = np.zeros(max(len(ordered) - 1, 0), np.int64), np.arange(len(ordered) - 1)
    for at in range(0, depth, WORD_BYTES):
        differ = words[ordered[alike] + at] ^ words[ordered[alike + 1] + at]
        lowest = differ & (~differ + np.uint64(1))
        shared[alike] += np.where(differ == 0, WORD_BYTES, np.bitwise_count(lowest - np.uint64(1)) // 8)
        alike = alike[differ == 0]
    return np.minimum(shared, depth)


def repeated_windows(pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Where strings of ``length`` bytes begin that also begin elsewhere in these different pieces.

    Returns runs of neighbouring beginnings as piece, first beginning and count.
    """
    sizes = np.array([len(piece) for piece in pieces])
    offsets = np.cumsum(sizes) - sizes
    text = b"".join(pieces)
    edges = np.zeros(len(text) + 1, np.int8)
    edges[offsets] += 1
    edges[offsets + sizes - length + 1] -= 1
    wanted = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    ordered = sorted_suffixes(text, wanted, length)
    alike = common_prefixes(text, ordered, length) >= length
    repeated = np.sort(ordered[np.append(alike, False) | np.append(False, alike)])
    piece = np.searchsorted(offsets, repeated, side="right") - 1
    breaks = np.flatnonzero((np.diff(repeated, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0))
    counts = np.diff(breaks, append=len(repeated))
    return list(zip(piece[breaks].tolist(), (repeated - offsets[piece])[breaks].tolist(), counts.tolist()))
