"""Content-defined chunking of texts, such that identical windows always fall in chunks with the same anchor.

A window's anchors are its minimizers: the fixed-length substrings with the lowest hash. They depend only on the
window's own bytes. The chunk around an anchor covers every window that has it as an anchor.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from celltrail.kernels.blocks import splitmix64_hash
from celltrail.llm.kernels.arrays import concat_ranges
from celltrail.llm.kernels.bwt import END_MARKER
from celltrail.llm.kernels.texts import Texts

STEP_BYTES = 1 << 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """View the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        max(len(data) - 7, 0), "<u8", np.ascontiguousarray(data), strides=(1,)
    )


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start offset. ``length`` must be at least eight."""
    packed = _uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = splitmix64_hash(hashes + packed[starts + offset])
    return hashes


@dataclass(frozen=True)
class TextChunker:
    window: int

    @property
    def anchor(self) -> int:
        return 8 * max(1, self.window // 16)

    @property
    def reach(self) -> int:
        """The number of windows that contain a given anchor."""
        return self.window - self.anchor + 1

    @property
    def width(self) -> int:
        return self.window + self.reach - 1

    def pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and anchor hash of each chunk, in order. Offsets are relative to the batch."""
        tail_sizes = np.minimum(np.diff(texts.bounds), self.window - 1)
        is_valid_start = np.ones(len(texts.data), bool)
        is_valid_start[concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)] = False
        chunks = [np.empty((3, 0), np.int64)]
        for block_start in range(0, len(texts.data) - self.window + 1, STEP_BYTES):
            packed = _uint64_windows(
                texts.data[block_start : block_start + STEP_BYTES + self.window - 1]
            ).copy()
            hash_state = np.zeros(len(packed) - self.anchor + 8, np.uint64)
            for offset in range(0, self.anchor, 8):
                hash_state += packed[offset : offset + len(hash_state)]
                hash_state *= HASH_MULTIPLIER
            hashes = (hash_state >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            minima = _sliding_reduce(np.minimum, hashes, self.reach)
            minima = np.pad(
                minima * is_valid_start[block_start : block_start + len(minima)],
                self.reach - 1,
            )
            anchors = np.flatnonzero(
                _sliding_reduce(np.maximum, minima, self.reach) == hashes
            )
            is_anchor = (
                sliding_window_view(minima, self.reach)[anchors]
                == hashes[anchors, None]
            )
            first = anchors - self.reach + 1 + is_anchor.argmax(axis=1)
            last = anchors - is_anchor[:, ::-1].argmax(axis=1)
            chunks.append(block_start + np.stack([first, last + self.window, anchors]))
        starts, ends, anchors = np.concatenate(chunks, axis=1)
        return starts, ends, hash_windows(texts.data, anchors, self.anchor)

    def letters(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the given chunks as fixed-width rows of bytes, padded with ``END_MARKER``."""
        offset = starts.min()
        rows = sliding_window_view(
            np.pad(texts.data[offset : ends.max()], (0, self.width)), self.width
        )[starts - offset]
        is_padding = (
            np.arange(self.width, dtype=np.uint8)
            >= (ends - starts).astype(np.uint8)[:, None]
        )
        return rows | is_padding * np.uint8(END_MARKER)
