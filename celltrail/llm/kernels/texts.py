"""Word splitting and line counting for a batch of UTF-8 texts stored as one byte array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from celltrail.llm.kernels.arrays import (
    sizes_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
)

SPACE, TAB, NEWLINE, RETURN = b" \t\n\r"


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def factorise(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes below ``len(values)``. Equal values share a code."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def count_distinct(
    codes: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Count the distinct 32-bit codes in each segment."""
    keys = np.sort(segment_ids << 32 | codes)
    return np.bincount(keys[is_run_start(keys)] >> 32, minlength=n_segments)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace."""

    starts: np.ndarray  # byte offset of each word in the batch
    sizes: np.ndarray  # length of each word in bytes
    bounds: np.ndarray  # per-text offsets into the word arrays
    values: pa.Array


@dataclass(frozen=True)
class Texts:
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        lookup_table = bytes(byte in characters for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def words(self) -> Words:
        is_word_byte = (self.data != SPACE) & ((self.data < TAB) | (self.data > RETURN))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        sizes = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        values = to_binary_array(self.data[is_word_byte], sizes_to_offsets(sizes))
        return Words(starts, sizes, np.searchsorted(starts, self.bounds), values)

    def code_points(self, words: Words) -> np.ndarray:
        """Return the length of each word in code points."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        n_extra = np.bincount(
            np.searchsorted(words.starts, continuations, "right") - 1,
            minlength=len(words.starts),
        )
        return words.sizes - n_extra

    def line_counts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
        newlines = np.flatnonzero(self.data == NEWLINE)
        starts = np.sort(np.concatenate([self.bounds[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([newlines, self.bounds[1:]]))
        has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
            words.starts, ends
        )
        lines_and_gaps = to_binary_array(
            self.data, np.column_stack([starts, ends]).ravel()
        )
        codes = factorise(lines_and_gaps.take(2 * np.flatnonzero(has_words)))
        offsets = np.searchsorted(starts[has_words], self.bounds)
        return np.diff(offsets), np.diff(offsets) - count_distinct(
            codes, offsets_to_segment_ids(offsets), len(self)
        )
