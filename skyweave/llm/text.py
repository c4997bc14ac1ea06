"""Words, lines and fingerprints of whole string columns, computed with numpy per Arrow batch.

A `Texts` holds the UTF-8 bytes of many texts end to end. Spans (words, lines, windows)
never cross a text. Fingerprints are 64-bit: equal spans always have equal ones, and two
different spans share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, so memory doesn't depend on batch sizes.
BLOCK_BYTES = 256 << 10

BYTES = np.arange(256)
#: Words `[^\x20\x09-\x0D]+`.
SPACED = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
#: Words `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`: digits, a-z and whatever is not ASCII.
ALNUM = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)
LINES = BYTES != 0x0A
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)

_BASE = 0xD6E8FEB86659FD93
_UNBASE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept for the task."""
    if base not in _powers or len(_powers[base]) < n:
        size = -(-n // 65536) * 65536
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def chain(*parts: np.ndarray) -> np.ndarray:
    """One fingerprint for each row of parallel fingerprints; their order counts."""
    out = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        out = mix(out * np.uint64(3) + part + np.uint64(1))
    return out


class Texts:
    """The texts of a string column, a null being an empty text."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        raw = raw[offsets[0]:offsets[-1]]
        self.data = LOWER[raw] if lower else raw
        self.offsets = offsets - offsets[0]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes for which `inside` (by byte) holds."""
        if not len(self.data):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        now = inside[self.data]
        filled = self.sizes > 0
        first, last = now.copy(), now.copy()
        first[1:] &= ~now[:-1]
        last[:-1] &= ~now[1:]
        opening, closing = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[opening], last[closing] = now[opening], now[closing]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """How many of the sorted positions lie in each text."""
        return np.diff(np.searchsorted(starts, self.offsets))

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The number of the text that holds each of the sorted positions."""
        return np.repeat(np.arange(len(self)), self.per_text(starts))

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_CODES[self.data] * powers(_BASE, len(self.data)), out=self._sums[1:])
        value = (self._sums[ends] - self._sums[starts]) * powers(_UNBASE, len(self.data) + 1)[starts]
        return mix(value + (ends - starts).astype(np.uint64))

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the words in order, and how many of them each text has."""
        starts, ends = self.spans(inside)
        return self.fingerprints(starts, ends), self.per_text(starts)

    def counts(self, member: np.ndarray) -> np.ndarray:
        """Bytes of each text for which `member` (by byte) holds."""
        sums = np.concatenate([[0], np.cumsum(member[self.data], dtype=np.int64)])
        return np.diff(sums[self.offsets])


def windows(words: np.ndarray, per_text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of `size` consecutive words, and how many of them each text has.

    A text with fewer words, but not none, has one window: all its words.
    """
    ends = np.cumsum(per_text)
    starts = ends - per_text
    number = np.where(per_text >= size, per_text - size + 1, np.minimum(per_text, 1))
    at = np.repeat(starts - (np.cumsum(number) - number), number) + np.arange(number.sum())
    end = np.repeat(ends, number)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    parts = [np.where(at + k < end, padded[at + k], np.uint64(0)) for k in range(size)]
    return (chain(*parts) if len(at) else np.empty(0, np.uint64)), number


def blocks(batch: pa.RecordBatch, text: int | str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about `most` bytes of text each, or one longer text."""
    column = batch.column(text) if isinstance(text, int) else batch.column(batch.schema.get_field_index(text))
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0)) if len(sizes) else []
    edges = np.unique([0, *cuts, batch.num_rows])
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(start, end - start)
