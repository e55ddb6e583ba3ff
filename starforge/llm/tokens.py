"""Hashes of words and word shingles, computed for many texts at once.

A word is a run of bytes other than space and the ASCII controls 9 to 13;
``A`` to ``Z`` count as lower case. The bytes of a whole batch are hashed with
prefix sums, so no Python object is made for a word. Hashes have 64 bits and
depend on the words alone, which makes them comparable across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number's information over all its bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# For comparing wording, punctuation separates words as well.
_MARKS = _SPACE | np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_LOWER = np.arange(256, dtype=np.uint64) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint64)
_BYTE = mix(_LOWER + np.uint64(1))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in one array, and where each text begins and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``SLICE_BYTES`` together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def words(texts: pa.Array, marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and at which word each text begins and the last ends.

    With ``marks``, ASCII punctuation separates words too.
    """
    data, at = text_bytes(texts)
    n = len(data)
    solid = ~(_MARKS if marks else _SPACE)[data]
    border = np.zeros(n + 1, bool)
    border[at] = True
    begins = solid & border[:-1]
    begins[1:] |= solid[1:] & ~solid[:-1]
    ends = solid & border[1:]
    ends[:-1] |= solid[:-1] & ~solid[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers_of(_BASE, n), out=total[1:])
    hashes = mix((total[last] - total[first]) * _powers_of(pow(_BASE, -1, 1 << 64), n + 1)[first])
    return hashes, np.searchsorted(first, at)


def shingles(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``n`` words, by text, and where each text's runs begin.

    A text with fewer words has one run of all of them; one without words has none.
    """
    counts = np.diff(at)
    left = np.repeat(at[1:], counts) - np.arange(len(hashes))
    run = np.zeros(len(hashes), np.uint64)
    place = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for j in range(min(n, len(hashes))):
        part = hashes[j:] * place[j]
        part[left[: len(part)] <= j] = 0
        run[: len(part)] += part
    keep = left >= n
    short = at[:-1][(counts > 0) & (counts < n)]
    keep[short] = True
    return mix(run[keep]), np.concatenate([[0], np.cumsum(keep)])[at]


def letter_runs(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``n`` bytes within a text, and where each text's runs begin."""
    data, at = text_bytes(texts)
    place = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    size = max(len(data) - n + 1, 0)
    run = np.zeros(size, np.uint64)
    for j in range(n):
        run += _BYTE[data[j : j + size]] * place[j]
    keep = (np.repeat(at[1:], np.diff(at)) - np.arange(len(data)) >= n)[:size]
    return mix(run[keep]), np.concatenate([[0], np.cumsum(keep)])[np.minimum(at, size)]


class Known:
    """A fixed set of hashes that finds its members in long arrays."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(np.asarray(hashes, np.uint64))
        self.slots = np.zeros(1 << 20, bool)
        self.slots[self.hashes >> np.uint64(44)] = True

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in ``runs`` of known hashes, and the number of each among the sorted hashes."""
        maybe = np.flatnonzero(self.slots[runs >> np.uint64(44)])
        if not len(maybe):
            return maybe, maybe
        number = np.minimum(np.searchsorted(self.hashes, runs[maybe]), len(self.hashes) - 1)
        found = self.hashes[number] == runs[maybe]
        return maybe[found], number[found]
