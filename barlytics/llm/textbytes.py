"""Vectorised work on whole columns of texts inside a Spark task.

The functions take the bytes of many texts at once, as Arrow hands them over, and find words and
hash words, word sequences and byte windows with array operations. No text becomes a Python string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes; a longer text makes a run of its own.
#: Hashing takes about 60 bytes of memory for each byte of a run, in every Python process of an executor.
RUN_BYTES = 1 << 18
#: Byte strings from this length on need more than one sum modulo 2^64.
LONG_BYTES = 512

_BASE = np.uint64(0x9E3779B97F4A7C1B)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, row after the last, bytes, offsets of each row in the bytes).

    ``texts`` is a string or binary array without nulls.
    """
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 flags, true for the byte values within the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all rows, and per row the position of its first word.

    A word is a longest run of bytes flagged in ``is_word``; words never cross rows.
    """
    inside = is_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    start[firsts] = inside[firsts]
    end[lasts] = inside[lasts]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (splitmix64's last steps)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += ord("a") - ord("A")
_FOLDED_VALUES = _BYTE_VALUES[_FOLDED]


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 2 * RUN_BYTES)
        _powers = np.full(n, _BASE, np.uint64)
        _powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        _inverses = np.full(n, _BASE_INVERSE, np.uint64)
        _inverses[0] = 1
        np.multiply.accumulate(_inverses, out=_inverses)


def running_hash(values: np.ndarray) -> np.ndarray:
    """Sums from which ``window_hash`` takes the hash of any window of the 64-bit values."""
    _grow_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=sums[1:])
    return sums


def running_byte_hash(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """``running_hash`` of bytes; with ``fold_case`` A-Z count as a-z."""
    return running_hash((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data])


def window_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the windows [start, end): equal contents give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def byte_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False, sums: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the byte strings [start, end), of any length; with ``fold_case`` A-Z count as a-z.

    Sums modulo 2^64 are equal for some regular strings of ``LONG_BYTES`` and more that differ. So up to nearly
    twice that length the hashes of two shorter strings that cover it are joined, and beyond a cryptographic
    digest is taken. ``sums`` is ``running_byte_hash`` of the data, if at hand.
    """
    sums = running_byte_hash(data, fold_case) if sums is None else sums
    hashes, size, part = window_hash(sums, starts, ends), ends - starts, LONG_BYTES - 1
    two = np.flatnonzero((size > part) & (size <= 2 * part))
    low, high = starts[two], ends[two]
    hashes[two] = mix(mix(window_hash(sums, low, low + part) + size[two].astype(np.uint64)) ^ window_hash(sums, high - part, high))
    for k in np.flatnonzero(size > 2 * part).tolist():
        own = data[starts[k]:ends[k]]
        digest = hashlib.blake2b((_FOLDED[own] if fold_case else own).tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def sequence_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values, one for each position that has so many."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    at = np.arange(n)
    return window_hash(running_hash(hashes), at, at + length)
