"""NumPy helpers for hashing and ragged arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd multiplier (2^64 divided by the golden ratio), and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so that sums of the results are well-distributed hashes."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for every (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    ties = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[ties]] = mask[order[ties + 1]] = True
    return mask


class Lists(NamedTuple):
    """A ragged array in which list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Lists":
        return cls(
            array.flatten().to_numpy(),
            sizes_to_offsets(array.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_binary(cls, array: pa.Array, dtype) -> "Lists":
        """Deserialize `to_binary` output. With dtype `uint8`, return the bytes of any string array without nulls."""
        array = array.cast(pa.large_binary())
        offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset :][
            : len(array) + 1
        ]
        data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    @classmethod
    def concatenate(cls, parts: list["Lists"]) -> "Lists":
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Lists":
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return Lists(self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each list."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def ending_with(self, value: int) -> "Lists":
        return Lists(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )

    def sorted(self) -> tuple["Lists", np.ndarray]:
        """Return the sorted lists and a mask of each value's first occurrence within its list."""
        values = self.values.copy()
        offsets = self.bounds.tolist()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return Lists(values, self.bounds), is_first[:-1]

    def distinct(self) -> "Lists":
        """Sort and deduplicate each list."""
        sorted_lists, is_first = self.sorted()
        return sorted_lists.where(is_first)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array. Spark has no unsigned types, so hashes are reinterpreted as signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def to_binary(self) -> pa.Array:
        """Serialize each list to raw bytes, which Spark transfers without per-element processing."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )
