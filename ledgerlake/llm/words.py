"""Words of many texts at once, as 64-bit hashes, computed with numpy over an Arrow column.

A word is a maximal run of word bytes of the UTF-8 text. Its hash depends on its bytes alone, so every
task of a cluster gives the same word the same hash and words can be counted and joined by it.
Null texts have no words. Memory follows the segment length, not the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finishing step of splitmix64); a permutation."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes, lower: bool = False) -> np.ndarray:
    """A value for each byte: 0 for separators, else a scrambled non-zero number. With ``lower``,
    A-Z have the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Words are runs of anything but white space: as written, and with A-Z in lower case.
PLAIN = byte_values(WHITESPACE)
LOWER = byte_values(WHITESPACE, lower=True)
#: Words are runs of ASCII letters (in lower case), digits and everything beyond ASCII.
ALPHANUMERIC = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as were ever asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SEGMENT_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


class Words(NamedTuple):
    """Words of a run of texts: ``hash[first[i]:first[i + 1]]`` are those of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``."""

    hash: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def texts(column: pa.Array, most_bytes: int = 4 * SEGMENT_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``most_bytes``; yields (first row, row
    after the last, bytes, offsets of the texts in them). Nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _segments(inside: np.ndarray, borders: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about SEGMENT_BYTES that end where no word is cut."""
    at, n = 0, len(inside)
    while at < n:
        end = min(n, at + SEGMENT_BYTES)
        if end < n:
            gaps = np.flatnonzero(~inside[at:end])
            border = int(borders[np.searchsorted(borders, end, "right") - 1])
            cut = max(at + int(gaps[-1]) + 1 if len(gaps) else at, border)
            if cut <= at:  # one word longer than a segment
                gap = np.flatnonzero(~inside[end:])
                later = borders[np.searchsorted(borders, end, "right") :]
                cut = min(end + int(gap[0]) if len(gap) else n, int(later[0]) if len(later) else n)
            end = cut
        yield at, end
        at = end


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    """Hash every word of the texts that lie in ``data`` between consecutive ``offsets``."""
    inside = (values != 0)[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    borders = offsets[offsets < len(data)]
    before[borders] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[borders[borders > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    out = np.empty(len(start), np.uint64)
    for a, b in _segments(inside, borders):
        i, j = np.searchsorted(start, (a, b))
        if i < j:
            up, down = _powers.get(b - a + 1)
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(values[data[a:b]] * up[: b - a], out=sums[1:])
            out[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * down[start[i:j] - a]
    return Words(mix(out), np.searchsorted(start, offsets), start, end, data)


def sequence_keys(found: Words) -> np.ndarray:
    """A name for each text's whole sequence of words; 0 for texts without words."""
    n = np.diff(found.first)
    place = np.arange(len(found.hash)) - np.repeat(found.first[:-1], n)
    sums = np.zeros(len(found.hash) + 1, np.uint64)
    np.cumsum(mix(found.hash + mix(place.astype(np.uint64))), out=sums[1:])
    keys = mix(sums[found.first[1:]] - sums[found.first[:-1]] + n.astype(np.uint64))
    return np.where(n > 0, keys, np.uint64(0)).view(np.int64)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive word hashes; one per starting word, none at the end."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= np.uint64(_BASE)
        out += hashes[j : j + n]
    return mix(out)


def batches(column_batches: Iterator[pa.RecordBatch], values: np.ndarray, text: str = "text", most_bytes: int = 4 * SEGMENT_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The words of each run of texts (about ``most_bytes``) in a stream of record batches, with the rows they belong to.
    They take some thirty times the memory of the texts."""
    for batch in column_batches:
        for row, end, data, offsets in texts(batch.column(text), most_bytes):
            yield batch.slice(row, end - row), words(data, offsets, values)
