"""Repeat detection within each text of a batch, using a suffix array over words or code points."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from celltrail.llm.kernels.arrays import (
    sizes_to_offsets,
    to_list_array,
    is_run_start,
    offsets_to_segment_ids,
    reduce_segments,
    concat_ranges,
    merge_spans,
)
from celltrail.llm.kernels.texts import Texts, Words

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and its longest common prefix (LCP) array.

    The last symbol must be a unique sentinel. Each pass sorts only the suffixes that are still tied.
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    active_idx = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int32)
    ranks_by_level = []
    while True:
        run_start_mask = is_run_start(keys)
        rank[suffix_array[active_idx]] = np.maximum.accumulate(
            np.where(run_start_mask, active_idx, 0)
        )
        active_idx = active_idx[~(run_start_mask & np.roll(run_start_mask, -1))]
        if not len(active_idx):
            break
        tied = suffix_array[active_idx]
        keys = (
            rank[tied].astype(np.int64) << 32 | rank[tied + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank.copy())
        sort_idx = np.argsort(keys)
        suffix_array[active_idx], keys = tied[sort_idx], keys[sort_idx]

    candidates = np.flatnonzero(~is_run_start(symbols[suffix_array])[1:])
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    match_len = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        match_len += (rank[left + match_len] == rank[right + match_len]) * (1 << level)
    lcp = np.zeros(len(symbols) - 1, np.int64)
    lcp[candidates] = match_len
    return suffix_array, lcp


def words_to_code_points(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Join each text's words with single spaces and return the code points and per-text offsets."""
    joined = pc.binary_join(to_list_array(words.values, words.bounds), b" ")
    code_points = np.frombuffer(
        Texts.of(joined).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(
        pc.utf8_length(joined.cast(pa.string())).to_numpy()
    )


def _find_repeated_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted start positions of windows with duplicate hashes. Collisions can add rare false positives."""
    hashes = symbols.view(np.uint64) * HASH_MULTIPLIER
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= HASH_MULTIPLIER
        combined += hashes[step:]
        hashes = combined
        hashed_width = hashed_width + step
    position_bits = len(hashes).bit_length()
    keys = np.sort(
        hashes.view(np.int64) & (-1 << position_bits) | np.arange(len(hashes))
    )
    run_start_mask = is_run_start(keys >> position_bits)
    return np.sort(
        keys[~(run_start_mask & np.roll(run_start_mask, -1))]
        & ((1 << position_bits) - 1)
    )


def find_maximal_repeats(
    codes: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal repeat occurrence that is not contained in a longer one.

    Texts are segments of 32-bit codes. A repeat of at least ``min_length`` codes consists of repeated windows of that
    width, so the suffix array only needs to include the spans those windows cover.

    A suffix's deepest LCP interval is the longest repeat starting at that position, so it is right-maximal. It is also
    left-maximal unless the suffix one code earlier lies in a deeper interval.
    """
    keyed_codes = offsets_to_segment_ids(offsets) << 32 | codes
    min_length = max(min_length, 1)
    window_starts = _find_repeated_windows(keyed_codes, min_length)
    if not len(window_starts):
        return window_starts, window_starts
    span_starts, span_ends = merge_spans(window_starts, window_starts + min_length)
    positions = concat_ranges(span_starts, span_ends - span_starts)
    symbols = np.insert(
        keyed_codes[positions],
        np.cumsum(span_ends - span_starts),
        -1 - np.arange(len(span_starts)),
    )
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    repeat_lengths = repeat_lengths[symbols >= 0]
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.roll(repeat_lengths, 1) <= repeat_lengths)
    )
    return positions[starts], repeat_lengths[starts]


def covered_spans(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping repeats within each text. Return span starts, span ends and per-text offsets into the spans."""
    text_prefix = np.searchsorted(offsets, starts, "right") << 32
    span_starts, ends = (
        boundary & 0xFFFFFFFF
        for boundary in merge_spans(text_prefix + starts, text_prefix + ends)
    )
    return span_starts, ends, np.searchsorted(span_starts, offsets)


def covered_sizes(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the total length covered by repeats in each text, counting overlaps once."""
    span_starts, ends, span_offsets = covered_spans(offsets, starts, ends)
    return reduce_segments(ends - span_starts, span_offsets)
