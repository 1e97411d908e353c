"""Whole texts as arrays: words, hashes and shingles of an Arrow column, without per-word Python."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between search terms: ASCII except letters and digits.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TURN = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on every input bit."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_BYTE[_SPACE] = 0
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base & (2**64 - 1), np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


@dataclass
class Words:
    """The words of some texts. Word i covers ``data[starts[i]:ends[i]]``; text d has words ``first[d]`` to ``first[d + 1]``."""
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sums = np.cumsum(_BYTE[self.data] * _power_table(_TURN, len(self.data)), dtype=np.uint64)
        before = np.where(self.starts > 0, sums[self.starts - 1], np.uint64(0))
        back = _power_table(pow(_TURN, -1, 2**64), len(self.data))
        return mix((sums[self.ends - 1] - before) * back[self.starts] + (self.ends - self.starts).astype(np.uint64))


def text_column(column: pa.Array) -> pa.Array:
    """The column with nulls as empty texts."""
    return pc.fill_null(column.cast(pa.string()), "")


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes of text, or values of lists; a longer row stands alone."""
    length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        begun = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, begun + most, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def words_of(column: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Words are runs of anything but the bytes ``between``, by default ASCII white space; ``lower`` turns A-Z into a-z first."""
    column = text_column(column)
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    space = between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(~space & before)
    return Words(data, offsets, starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, offsets))


def windows(words: Words, size: int = SHINGLE_WORDS, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, with each text's bounds among them.

    ``short``: a text with fewer words, but at least one, gives its whole sequence as one window.
    """
    hashes = words.hashes()
    counts = np.diff(words.first)
    made = np.maximum(counts - size + 1, 0)
    turn = np.uint64(_TURN)
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = rolled * turn + hashes[k:k + len(rolled)]
    place = np.arange(made.sum()) + np.repeat(words.first[:-1] - (np.cumsum(made) - made), made)
    found = mix(rolled[place])
    few = np.flatnonzero((counts > 0) & (counts < size)) if short else np.zeros(0, int)
    bounds = np.concatenate([[0], np.cumsum(made)])
    if len(few):
        whole = []
        for d in few:
            value = int(counts[d])
            for h in hashes[words.first[d]:words.first[d + 1]].tolist():
                value = (value * _TURN + h) % 2**64
            whole.append(value)
        found = np.insert(found, bounds[few], mix(np.array(whole, np.uint64)))
        made[few] = 1
        bounds = np.concatenate([[0], np.cumsum(made)])
    return found, bounds


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the signed ones that Spark holds."""
    return x.view(np.int64)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct windows of ``size`` lower-cased words, as hashes in order."""
    found, bounds = windows(words_of(column, lower=True), size)
    return [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set as a whole, as a signed value; 0 for an empty one."""
    salt = np.uint64(0x5851F42D4C957F2D)
    return signed(np.array([mix(s ^ salt).sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64))


def lists_of(values: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit values as one column of lists."""
    bounds = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int64), *map(signed, values)])))
