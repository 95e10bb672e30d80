"""Ragged arrays: variable-length rows stored in one flat NumPy array, matching Arrow's memory layout."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting at 0 and ending at the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's index within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype=np.uint8) -> "Ragged":
        """Build from a string or binary column without nulls, viewing its bytes as ``dtype`` without copying them."""
        large_binary = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = large_binary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            large_binary.offset : large_binary.offset + len(large_binary) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build from an Arrow column of numeric lists, treating null lists as empty."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype) -> "Ragged":
        """Build from Python lists of numbers."""
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets(list(map(len, rows))),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value holding the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
