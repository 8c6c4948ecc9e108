"""Words of many texts at once, as 64-bit codes computed on Arrow buffers with numpy.

A text is split into maximal runs of "word" bytes; every byte above 0x7F is one,
so UTF-8 characters stay whole.  A word's code is a polynomial over its bytes,
read off one running sum for the whole buffer: no Python object is made for a
word, a shingle or a text.  Equal words have equal codes everywhere and in every
run; where a result has to be exact, the bytes are compared after the codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64


def word_bytes(gaps: bytes) -> np.ndarray:
    """A table of 256 flags: which bytes belong to words, given those that do not."""
    table = np.ones(256, bool)
    table[np.frombuffer(gaps, np.uint8)] = False
    return table


#: Words end at ASCII white space only.
SPACED = word_bytes(b" \t\n\r\x0b\x0c")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes over all bits (two multiply and shift steps)."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


#: A 64-bit value for each byte; A-Z get those of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


class Powers:
    """The first powers of the base and of its inverse, computed once in a process.

    Functions that use it are sent to tasks by value; it travels empty.
    """

    def __init__(self):
        self.held = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))

    def __reduce__(self):
        return Powers, ()

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``n`` powers or more of each."""
        if len(self.held[0]) < n:
            size = max(2 * SLICE_BYTES, 1 << int(n).bit_length())
            steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            steps[:, 0] = 1
            self.held = tuple(np.cumprod(steps, axis=1))
        return self.held


POWERS = Powers()


@dataclass
class Words:
    """The words of a run of texts; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    row: int  # position of the first text in the array it came from
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray
    stems: tuple[np.ndarray, ...] = ()  # codes of the words' first bytes

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets, bytes) of runs of whole texts of about ``limit`` bytes; null is an empty text."""
    flat = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(flat):
        return
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(flat):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, offsets[row : stop + 1] - offsets[row], data[offsets[row] : offsets[stop]]
        row = stop


def words(texts: pa.Array, table: np.ndarray, limit: int = SLICE_BYTES, stems: tuple[int, ...] = ()) -> Iterator[Words]:
    """The words of all texts, case-folded for A-Z, a run of texts at a time.

    ``stems`` asks for codes of the first so many bytes of each word, or of all of a shorter one.
    """
    for row, offsets, data in text_slices(texts, limit):
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = table[data]
        starts = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]  # a word never spans two texts
        starts[cuts] = inside[1:-1][cuts]
        stops[cuts - 1] = inside[1:-1][cuts - 1]
        begin, end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        up, down = POWERS.first(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:n], out=sums[1:])
        code_to = lambda stop: mix((sums[stop] - sums[begin]) * down[begin])
        yield Words(
            row, data, begin, end, code_to(end), np.searchsorted(begin, offsets),
            tuple(code_to(np.minimum(begin + length, end)) for length in stems),
        )


def shingle_codes(code: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` consecutive words; those across two texts are the caller's to leave out."""
    n = len(code) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = code[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(_BASE) + code[k : n + k]
    return mix(out)
