"""Ragged arrays backed by flat NumPy buffers, and hashing utilities shared by the text kernels."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build one row of bytes per string or binary value. Nulls become empty rows."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(binary, pa.ChunkedArray):
            binary = binary.combine_chunks()
        _, offset_buffer, data = binary.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset :][
            : len(binary) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position (inclusive) to the end of its row."""
        return np.repeat(self.offsets[1:], self.sizes) - np.arange(len(self.values))

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given ``values``."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.sizes[rows]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[rows], sizes)], sizes
        )

    def sums(self, dtype=None) -> np.ndarray:
        totals = np.zeros(len(self), dtype or self.values.dtype)
        nonempty = self.sizes > 0
        totals[nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as one Arrow binary value."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        large_binary = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
        return large_binary.cast(pa.binary())


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_chunk_slices(
    strings: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a column into row slices of about ``chunk_bytes`` to bound a kernel's memory use."""
    sizes = pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(strings)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def word_hashes(texts: Ragged) -> Ragged:
    """Split each text on ASCII whitespace and return a 64-bit hash per word."""
    data = texts.values
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] | is_space[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    lengths = np.flatnonzero(is_boundary[1:] & ~is_space) + 1 - starts

    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, n_chunks)
    chunk_sizes = np.minimum(np.repeat(lengths, n_chunks) - chunk_offsets, 8)
    chunks = sliding_uint64(data)[np.repeat(starts, n_chunks) + chunk_offsets]
    chunks = chunks >> (64 - 8 * chunk_sizes).view(np.uint64)
    hashes = splitmix64(
        splitmix64(chunks) + (chunk_offsets + chunk_sizes).view(np.uint64)
    )
    return Ragged(
        Ragged.of_sizes(hashes, n_chunks).sums(), np.searchsorted(starts, texts.offsets)
    )
