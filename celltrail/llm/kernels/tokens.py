"""Tokenization kernels: encode text in chunks, merge adjacent encodings and decode token ids."""

import os
import unicodedata
from array import array
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from celltrail.llm.kernels.arrays import (
    sizes_to_offsets,
    to_list_array,
    to_struct_array,
)

WORD_CACHE_SIZE = 600_000
WORDS_PER_BATCH = 256
WORD_SEPARATOR = " \x01 "
INITIAL_WINDOW = 64  # characters on each side of a chunk boundary
MARGIN = 8  # tokens that must match between the re-encoded window and each chunk


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core, so tokenizer threads would only add per-thread caches.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer_json)


class _Splice(NamedTuple):
    kept: int  # tokens retained from the original chunk
    skipped: int  # tokens dropped at the window edge as truncation artifacts
    agreed: int  # tokens from the window edge to the end of the matching margin


def _width_including_marks(characters: Iterable[str], width: int) -> int:
    """Return the length of the prefix containing ``width`` characters, not counting combining marks.

    Marks are not counted because Unicode normalisation can reorder them over any distance.
    """
    count = 0
    for count, character in enumerate(characters, 1):
        width -= not unicodedata.category(character).startswith("M")
        if not width:
            break
    return count


def _find_splice(
    chunk_ids: np.ndarray,
    tail_ids: Sequence[int],
    window: np.ndarray,
    covers_chunk: bool,
) -> _Splice | None:
    """Find where to splice the window into the chunk before the boundary, or return None if their tokens differ.

    ``tail_ids`` is the chunk's part of the window, encoded separately. It ends where the chunk ends and starts where
    the window starts, so tokens it shares with both are correctly aligned, even in periodic text.
    """
    if covers_chunk:
        return _Splice(0, 0, 0)
    size = min(len(chunk_ids), len(tail_ids))
    n_shared = int(
        np.argmin(np.append(chunk_ids[::-1][:size] == tail_ids[::-1][:size], False))
    )
    n_skipped = len(tail_ids) - n_shared
    if n_shared < MARGIN or not np.array_equal(
        window[: n_skipped + MARGIN], tail_ids[: n_skipped + MARGIN]
    ):
        return None
    return _Splice(len(chunk_ids) - n_shared, n_skipped, n_skipped + MARGIN)


class Encoder:
    """A tokenizer without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = _load_tokenizer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        has_word_suffix = bool(
            getattr(self.tokenizer.model, "end_of_word_suffix", None)
        )
        probe = " a\t1\n.\r\x0b'\x0cs  "
        self.by_word = has_word_suffix and self.ids(probe) == [
            id_ for word in probe.split() for id_ in self.ids(word)
        ]
        self.divider = self.ids(WORD_SEPARATOR)
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _packed(self, texts: Sequence[bytes]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def _packed_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words as one string, which is much faster, then split the ids on a rare separator token.

        Falls back to encoding each word separately if any word contains the separator token.
        """
        ids = np.array(self.ids(WORD_SEPARATOR.encode().join(words).decode()), np.int32)
        ends = (
            np.flatnonzero(ids == self.divider[0]).tolist()
            if len(self.divider) == 1
            else []
        )
        if len(ends) != len(words) - 1:
            return self._packed(words)
        packed = ids.tobytes()
        return [
            packed[4 * (prev_end + 1) : 4 * end]
            for prev_end, end in pairwise([-1, *ends, len(ids)])
        ]

    def _packed_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode texts using a word cache. If whitespace is dropped, a word's tokens do not depend on its context."""
        if len(self.known) > WORD_CACHE_SIZE:
            self.known.clear()
        words_per_text = [text.split() for text in texts]
        cache_misses = list(set().union(*words_per_text).difference(self.known))
        for start in range(0, len(cache_misses), WORDS_PER_BATCH):
            batch = cache_misses[start : start + WORDS_PER_BATCH]
            self.known.update(zip(batch, self._packed_words(batch)))
        return [
            b"".join(map(self.known.__getitem__, words)) for words in words_per_text
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = (self._packed_by_word if self.by_word else self._packed)(
            texts.cast(pa.binary()).to_pylist()
        )
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            sizes_to_offsets([len(ids) // 4 for ids in packed]),
        )

    def concatenate(
        self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the token ids of ``left + right`` by merging their existing encodings.

        Re-encodes a window around the boundary, doubling its width until it aligns with the existing tokens on both
        sides. In the worst case, the window covers both texts.
        """
        width = INITIAL_WINDOW
        while True:
            tail = left[len(left) - _width_including_marks(reversed(left), width) :]
            head = right[: _width_including_marks(right, width)]
            window = np.array(self.ids(tail + head), np.int32)
            left_splice = _find_splice(
                left_ids, self.ids(tail), window, len(tail) == len(left)
            )
            right_splice = _find_splice(
                right_ids[::-1],
                self.ids(head)[::-1],
                window[::-1],
                len(head) == len(right),
            )
            if (
                left_splice
                and right_splice
                and left_splice.agreed + right_splice.agreed <= len(window)
            ):
                middle = window[
                    left_splice.skipped : len(window) - right_splice.skipped
                ]
                return np.concatenate(
                    [
                        left_ids[: left_splice.kept],
                        middle,
                        right_ids[len(right_ids) - right_splice.kept :],
                    ]
                )
            width *= 2

    def join(self, pairs: pa.StructArray) -> pa.ListArray:
        """Apply :meth:`concatenate` to each row of ``left, left_ids, right, right_ids``."""
        joined = [
            self.concatenate(
                left.as_py(),
                left_ids.values.to_numpy(),
                right.as_py(),
                right_ids.values.to_numpy(),
            )
            for left, left_ids, right, right_ids in zip(*pairs.flatten())
        ]
        return to_list_array(
            np.concatenate(joined), sizes_to_offsets([len(ids) for ids in joined])
        )

    def encode_trees(self, texts: pa.Array, leaf_chars: int) -> pa.ListArray:
        """Recursively halve texts longer than ``leaf_chars``, :meth:`encode` the leaves and :meth:`join` them."""
        is_long = pc.utf8_length(texts).to_numpy() > leaf_chars
        leaf_ids = self.encode(texts.filter(~is_long))
        if not is_long.any():
            return leaf_ids
        halves = (
            (text[: len(text) // 2], text[len(text) // 2 :])
            for text in texts.filter(is_long).to_pylist()
        )
        left, right = map(pa.array, zip(*halves))
        left_ids = self.encode_trees(left, leaf_chars)
        right_ids = self.encode_trees(right, leaf_chars)
        merged_ids = self.join(
            to_struct_array(
                left=left, left_ids=left_ids, right=right, right_ids=right_ids
            )
        )
        row_idx = np.concatenate([np.flatnonzero(~is_long), np.flatnonzero(is_long)])
        return pa.concat_arrays([leaf_ids, merged_ids]).take(np.argsort(row_idx))


class Decoder:
    """Decodes token ids to text, keeping special tokens and skipping out-of-vocabulary ids."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = _load_tokenizer(tokenizer_json)
        self.tokens = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )
        self.tokenizer = tokenizer if tokenizer.decoder else None

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        in_vocab = self.tokens.is_valid().to_numpy(zero_copy_only=False)
        unknown_idx = np.flatnonzero(
            (ids < 0) | (ids >= len(in_vocab)) | ~in_vocab.take(ids, mode="clip")
        )
        ids = np.delete(ids, unknown_idx)
        offsets = offsets - np.searchsorted(unknown_idx, offsets)
        if self.tokenizer:
            return pa.array(
                self.tokenizer.decode_batch(
                    to_list_array(ids, offsets).to_pylist(), skip_special_tokens=False
                )
            )
        return pc.binary_join(to_list_array(self.tokens.take(ids), offsets), " ")


class RoundTrip:
    def __init__(self, tokenizer_json: str, leaf_chars: int) -> None:
        self.encoder = Encoder(tokenizer_json)
        self.decoder = Decoder(tokenizer_json)
        self.leaf_chars = leaf_chars

    def apply(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encoder.encode_trees(texts, self.leaf_chars)
        return to_struct_array(ids=ids, decoded=self.decoder.decode(ids))
