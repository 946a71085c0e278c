"""NumPy views of the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD = 1024


@dataclass(frozen=True)
class Ragged:
    """Rows of differing length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Cut ``values`` into consecutive rows of these lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """The UTF-8 bytes of each text; a null has none."""
        plain = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = plain.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(plain) + 1, 8 * plain.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """The elements of each list; a null has none."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in that order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def to_binary(self) -> pa.Array:
        """The bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )

    def to_lists(self) -> pa.Array:
        """Each row as a list."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after another."""
    places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    places += np.arange(len(places))
    return places


def mix64(bits: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finalizer."""
    bits = bits ^ (bits >> 30)
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts with about ``size`` bytes or elements in a column, to bound working memory."""
    for batch in filter(len, batches):
        measure = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        totals = np.cumsum(
            measure(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD
        )
        starts = np.flatnonzero(np.diff(totals // size, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
            # Arrow's allocator would keep what the part needed, even while the worker is idle.
            pa.default_memory_pool().release_unused()
