"""Per-text statistics for a batch, transformed to be approximately normal within a class of texts."""

import string

import numpy as np

from celltrail.llm.kernels.arrays import offsets_to_segment_ids, reduce_segments
from celltrail.llm.kernels.texts import Texts, factorise, count_distinct

# ASCII character classes, each measured as a fraction of a text's non-whitespace characters
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = [
    "words",
    "word_length",
    "line_length",
    "new_words",
    "stutters",
    "repeated_lines",
    *CHARACTER_CLASSES,
]
LOGIT_SMOOTHING = 0.01


def _logit(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    ratio = counts / np.maximum(totals, 1)
    return np.log((ratio + LOGIT_SMOOTHING) / (1 - ratio + LOGIT_SMOOTHING))


def text_statistics(texts: Texts) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: log-scaled sizes and logit-scaled ratios. All values are finite."""
    words = texts.words()
    n_words = np.diff(words.bounds)
    n_chars = reduce_segments(texts.code_points(words), words.bounds)
    codes = factorise(words.values)
    text_ids = offsets_to_segment_ids(words.bounds)
    adjacent_repeat_text_ids = text_ids[1:][
        (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    n_lines, n_repeated_lines = texts.line_counts(words)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_chars / np.maximum(n_words, 1)),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            _logit(count_distinct(codes, text_ids, len(texts)), n_words),
            _logit(
                np.bincount(adjacent_repeat_text_ids, minlength=len(texts)), n_words
            ),
            _logit(n_repeated_lines, n_lines),
            *(
                _logit(texts.count(texts.among(chars.encode())), n_chars)
                for chars in CHARACTER_CLASSES.values()
            ),
        ]
    )
