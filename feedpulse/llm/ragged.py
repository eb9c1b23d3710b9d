"""Rows of unequal length in one flat array, which NumPy works on without a loop over rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feedpulse.llm.batches import split_by_weight

_PAIRS_PER_CHUNK = 1 << 15
_BITS_PER_CHUNK = 1 << 24


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i] : offsets[i + 1]]``; the first offset is zero."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Cut ``values`` into rows of the given ``sizes``."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_bytes(cls, column: pa.Array, kind: type = np.uint8) -> "Ragged":
        """The bytes of a string or binary column, as numbers of one ``kind``; null is empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            kind
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the row that it is in."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the values that ``keep`` marks."""
        dropped = np.flatnonzero(~keep)
        return Ragged(
            self.values[keep], self.offsets - np.searchsorted(dropped, self.offsets)
        )

    def as_sets(self) -> "Ragged":
        """Each row sorted, and without repeats."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_new = run_start_mask(values)
        is_new[self.offsets[:-1][self.sizes > 0]] = True
        return Ragged(values, self.offsets).where(is_new)

    def to_lists(self) -> pa.Array:
        """A column of type ``array``."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """A column of type ``binary`` that holds each row's bytes."""
        ends = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, ends, data])


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    """The rows of a matrix."""
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return is_new


def run_start_indices(is_new: np.ndarray) -> np.ndarray:
    """For each position, the latest one up to it that ``is_new`` marks."""
    return np.maximum.accumulate(np.where(is_new, np.arange(len(is_new)), 0))


def expand_row_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row number ``sizes[row]`` times, and beside it the steps 0, 1, 2 and so on."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]


def iter_range_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row number with every number of its range, a cache-sized chunk of rows at a time."""
    sizes = np.maximum(stops - starts, 0)
    for first, last in split_by_weight(sizes, _PAIRS_PER_CHUNK):
        rows, steps = expand_row_indices(sizes[first:last])
        yield first + rows, starts[first + rows] + steps


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a row and a column number, in order, and how often each occurs."""
    height, width = (int(numbers.max(initial=0)) + 1 for numbers in (rows, columns))
    # Narrow numbers sort about twice as fast.
    kind = np.int32 if height * width < 2**31 else np.int64
    cells, counts = np.unique(
        rows.astype(kind) * width + columns.astype(kind), return_counts=True
    )
    return *np.divmod(cells.astype(np.int64), width), counts


def build_parity_bitmaps(
    rows: np.ndarray, hashes: np.ndarray, count: int, bits: int
) -> np.ndarray:
    """For each of ``count`` rows, ``bits`` bits in 64-bit words; each of its hashes flips one."""
    places = hashes % np.uint64(bits)
    bitmaps = np.zeros(count * (bits // 64), np.uint64)
    words = rows * (bits // 64) + (places >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(bitmaps, words, np.uint64(1) << (places & np.uint64(63)))
    return bitmaps.reshape(count, bits // 64)


def hamming_distances(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """The population count of the XOR of each pair of bitmaps."""
    different = bitmaps.take(left, axis=0) ^ bitmaps.take(right, axis=0)
    return np.bitwise_count(different).sum(axis=1, dtype=np.int64)


def intersection_sizes(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact size of each pair's intersection, for many pairs among a stretch of ``sets``.

    Each value that occurs twice or more in the stretch gets a bit of its own.
    """
    first = min(left.min(), right.min())
    last = max(left.max(), right.max())
    offsets = sets.offsets[first : last + 2]
    stretch = Ragged(sets.values[offsets[0] : offsets[-1]], offsets - offsets[0])
    _, codes, counts = np.unique(
        stretch.values, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    places = np.cumsum(counts > 1, dtype=np.uint64)
    rows = stretch.owners[is_shared]
    bits = 64 * (int(places.max(initial=0)) // 64 + 1)
    bitmaps = build_parity_bitmaps(rows, places[codes[is_shared]], len(stretch), bits)
    chunks = split_by_weight(np.full(len(left), bits), _BITS_PER_CHUNK)
    common = (
        bitmaps[left[a:b] - first] & bitmaps[right[a:b] - first] for a, b in chunks
    )
    return np.concatenate([np.bitwise_count(chunk).sum(axis=1) for chunk in common])
