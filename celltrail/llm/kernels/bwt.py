"""External-memory Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a collection of strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino. The strings are the rows of a matrix. Each pass processes
one column, from last to first, and inserts one more suffix of every string that is long enough. A pass reads the
previous pass's file sequentially and writes a new one, computing the insert positions of the next suffixes as it goes.
Only one block of the file and a few integers per string are held in memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

END_MARKER = 0xFF  # sentinel before and after each string; never occurs in UTF-8
MAX_WIDTH = 254
BLOCK_ENTRIES = 1 << 16

# One entry per sorted suffix: its id, the preceding symbol, and its LCP length with the previous entry.
ENTRY = np.dtype([("suffix", "<u4"), ("symbol", "u1"), ("common", "u1")])
RAW_ENTRY = np.dtype((np.void, ENTRY.itemsize))


class Edits(NamedTuple):
    """The insertions and LCP updates of one pass, sorted by position in its output file."""

    inserted_at: np.ndarray
    strings: np.ndarray  # string id of each inserted suffix
    changed_at: (
        np.ndarray
    )  # positions of the inserted entries and their immediate successors
    common: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # With the ranges in reverse order, the gaps between them have descending indices, so reduceat skips them.
    return np.minimum.reduceat(values, np.column_stack([starts, ends])[::-1].ravel())[
        -2::-2
    ]


class NextEditsBuilder:
    """Computes the edits of the next pass by scanning the blocks of a file in order.

    By LF mapping, if a new suffix is preceded by the ``r``-th occurrence of symbol ``c``, its extension is the ``r``-th
    suffix that starts with ``c``. The extension's LCP is one plus the minimum LCP since the previous occurrence.
    """

    def __init__(self) -> None:
        self.seen = np.zeros(END_MARKER, np.int64)
        self.least_since = np.full(END_MARKER, -1, np.int16)
        self.last_was_fresh = np.zeros(END_MARKER, bool)
        self.found = []

    def scan(self, block: np.ndarray, insert_mask: np.ndarray) -> None:
        symbols = np.ascontiguousarray(block["symbol"])
        lcp = np.full(len(block) + 2, MAX_WIDTH, np.uint8)
        lcp[:-2] = block["common"]
        order = np.argsort(symbols, kind="stable")
        offsets = np.searchsorted(
            symbols, np.arange(END_MARKER + 1, dtype=np.uint8), sorter=order
        )
        counts = offsets[1:] - offsets[:-1]
        present = np.flatnonzero(counts)
        first_idx = offsets[present]
        last_idx = offsets[present + 1] - 1

        is_new = insert_mask.take(order[: offsets[END_MARKER]])
        follows_new = np.concatenate([is_new[-1:], is_new[:-1]])
        follows_new[first_idx] = self.last_was_fresh[present]
        affected = np.flatnonzero(is_new | follows_new)
        positions = order[affected]
        symbol = symbols[positions]
        rank = affected - offsets.take(symbol)
        first_in_block = np.flatnonzero(rank == 0)
        range_starts = order[affected - 1] + 1
        range_starts[first_in_block] = 0
        min_lcp = _range_minima(lcp, range_starts, positions + 1).astype(np.int16)
        min_lcp[first_in_block] = np.minimum(
            min_lcp[first_in_block], self.least_since[symbol[first_in_block]]
        )
        self.found.append(
            (
                symbol,
                self.seen.take(symbol) + rank,
                min_lcp + 1,
                is_new[affected],
                block["suffix"][positions],
            )
        )

        self.seen += counts
        self.least_since = np.minimum(self.least_since, lcp.min())
        self.least_since[present] = _range_minima(
            lcp, order[last_idx] + 1, np.full(len(last_idx), len(block) + 1)
        )
        self.last_was_fresh[present] = is_new[last_idx]

    def edits(self, new_strings: np.ndarray, n_strings: int, width: int) -> Edits:
        """Build the next edits. The empty suffixes of ``new_strings`` sort last among those of all ``n_strings`` so far."""
        symbol, rank, lcp, is_new, suffix = (
            np.concatenate(part) for part in zip(*self.found)
        )
        order = np.argsort(symbol, kind="stable")
        positions = (n_strings + np.cumsum(self.seen) - self.seen).take(symbol) + rank
        new_idx = order.compress(is_new.take(order))
        extended = (
            positions.take(new_idx),
            suffix.take(new_idx) // (width + 1),
            positions.take(order),
            lcp.take(order),
        )
        return Edits(*map(np.append, _build_empty_suffix_edits(new_strings), extended))


def _build_empty_suffix_edits(string_ids: np.ndarray) -> Edits:
    return Edits(
        string_ids, string_ids, string_ids, np.zeros(len(string_ids), np.uint8)
    )


def _merged(
    source: pa.NativeFile,
    size: int,
    entries: np.ndarray,
    edits: Edits,
    block_entries: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the blocks of the next file, ``size`` entries in total, each with a mask of its newly inserted entries."""
    for start in range(0, size, block_entries):
        stop = min(start + block_entries, size)
        inserted = slice(*np.searchsorted(edits.inserted_at, [start, stop]))
        changed = slice(*np.searchsorted(edits.changed_at, [start, stop]))
        positions = edits.inserted_at[inserted] - start
        insert_mask = np.zeros(stop - start, bool)
        insert_mask[positions] = True
        raw = np.empty(stop - start, RAW_ENTRY)
        raw[~insert_mask] = np.frombuffer(
            source.read((len(raw) - len(positions)) * ENTRY.itemsize), RAW_ENTRY
        )
        raw[positions] = entries[inserted].view(RAW_ENTRY)
        block = raw.view(ENTRY)
        block["common"][edits.changed_at[changed] - start] = edits.common[changed]
        yield block, insert_mask


def sort_suffixes(
    strings: np.ndarray,
    filesystem: FileSystem,
    prefix: str,
    block_entries: int = BLOCK_ENTRIES,
) -> Iterator[np.ndarray]:
    """Yield all suffixes of ``strings`` in sorted order, as blocks of ``ENTRY``. Ties are broken by row order.

    ``strings`` has one row per string, longest first, padded with ``END_MARKER``. The id of a suffix is
    ``row * (width + 1) + column``. Temporary files are named ``prefix`` plus a number and are deleted once read.
    """
    width = strings.shape[1]
    lengths = np.count_nonzero(strings != END_MARKER, axis=1)
    edits = _build_empty_suffix_edits(np.flatnonzero(lengths == lengths[0]))
    size = 0
    previous_path = None
    for column in range(lengths[0], -1, -1):
        entries = np.zeros(len(edits.strings), ENTRY)
        entries["suffix"] = edits.strings * (width + 1) + column
        entries["symbol"] = (
            strings[:, column - 1].take(edits.strings) if column else END_MARKER
        )
        size += len(entries)
        path = f"{prefix}{column}"
        builder = NextEditsBuilder()
        source = (
            filesystem.open_input_stream(previous_path)
            if previous_path
            else pa.BufferReader(b"")
        )
        with source, filesystem.open_output_stream(path) as sink:
            for block, insert_mask in _merged(
                source, size, entries, edits, block_entries
            ):
                sink.write(block.view(np.uint8))
                builder.scan(block, insert_mask)
        if previous_path:
            filesystem.delete_file(previous_path)
        new_strings = np.flatnonzero(lengths == column - 1)
        previous_path = path
        edits = builder.edits(
            new_strings, np.count_nonzero(lengths >= column - 1), width
        )
    with filesystem.open_input_stream(previous_path) as source:
        while chunk := source.read(block_entries * ENTRY.itemsize):
            yield np.frombuffer(chunk, ENTRY)
    filesystem.delete_file(previous_path)
