"""Quality rules that filter out repetitive text, using suffix arrays over words and code points."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from celltrail.llm.columns import quoted_col, sliced_udf, clean_text, with_struct_fields
from celltrail.llm.kernels.arrays import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    reduce_segments,
    to_struct_array,
)
from celltrail.llm.kernels.repeats import (
    covered_sizes,
    covered_spans,
    find_maximal_repeats,
    words_to_code_points,
)
from celltrail.llm.kernels.texts import SPACE, Texts, factorise

SYMBOLS = b"#*$%&|<>"
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    # Word-level base rules
    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20  # maximum percentage of words in duplicate n-grams

    # Rules on maximal repeated substrings, measured in non-whitespace code points
    min_repeat_chars: int = 20  # shorter repeats are normal in natural language
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 2_000


def _compute_metrics(array: pa.Array, rules: RepetitionRules) -> pa.Array:
    texts = Texts.of(array)
    words = texts.words()
    word_char_offsets = sizes_to_offsets(texts.code_points(words))
    text_char_offsets = word_char_offsets[words.bounds]

    starts, lengths = find_maximal_repeats(
        factorise(words.values), words.bounds, rules.window_words
    )
    n_repeat_words = covered_sizes(words.bounds, starts, starts + lengths)

    code_points, code_point_offsets = words_to_code_points(words)
    starts, lengths = find_maximal_repeats(
        code_points, code_point_offsets, rules.min_repeat_chars
    )
    space_positions = np.flatnonzero(code_points == SPACE)
    starts, stops = (
        positions - np.searchsorted(space_positions, positions)
        for positions in (starts, starts + lengths)
    )
    meets_min_length = stops - starts >= max(rules.min_repeat_chars, 1)
    starts, stops = starts[meets_min_length], stops[meets_min_length]

    word_ranges = np.searchsorted(
        word_char_offsets, starts, "right"
    ) - 1, np.searchsorted(word_char_offsets, stops)
    span_starts, span_ends, span_offsets = covered_spans(words.bounds, *word_ranges)
    text_start = words.bounds[offsets_to_segment_ids(span_offsets)]
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=np.diff(text_char_offsets),
        n_symbols=texts.count(texts.among(SYMBOLS)),
        n_dup_lines=texts.line_counts(words)[1],
        n_repeat_words=n_repeat_words,
        covered_chars=covered_sizes(text_char_offsets, starts, stops),
        longest_repeat=reduce_segments(
            stops - starts, np.searchsorted(starts, text_char_offsets), np.maximum
        ),
        repeat_spans=to_list_array(
            to_struct_array(start=span_starts - text_start, end=span_ends - text_start),
            span_offsets,
        ),
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Compute repetition metrics for each text and check them against ``rules``. Requires no shuffle.

    Words are split on ASCII whitespace and compared exactly. The following columns are added, replacing any existing
    columns with the same names:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``), ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in duplicate n-grams);
    - ``covered_chars`` (code points in the union of the maximal repeated substrings), ``longest_repeat`` (length in
      code points) and ``repeat_spans`` (half-open index ranges of the words that overlap a repeat).
      A repeat may start or end mid-word. All whitespace runs compare equal and are excluded from lengths.
      Occurrences may overlap, and the first occurrence is also counted;
    - ``base_failed`` (fails a word-level rule) and ``kept`` (passes all rules).

    Null text is treated as empty: its counts are zero and it fails ``min_words``. Rows, including duplicates, are
    evaluated independently, and empty input returns an empty result.
    """
    with_metrics = with_struct_fields(
        docs,
        sliced_udf(partial(_compute_metrics, rules=rules), METRICS_SCHEMA)(
            clean_text(text)
        ),
        METRICS_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_coverage = col("covered_chars") <= rules.max_covered_fraction * col(
        "word_chars"
    )
    passes_all_rules = (
        ~base_failed
        & passes_coverage
        & (col("longest_repeat") <= rules.max_longest_repeat)
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_all_rules}
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_repetition`, with their original columns unchanged."""
    wrapped = docs.select(struct("*").alias("row"), quoted_col(text).alias("text"))
    return evaluate_repetition(wrapped, rules).filter("kept").select("row.*")
