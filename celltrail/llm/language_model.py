"""Score texts by how well a context-mixing model trained on a corpus compresses them, alongside a unigram baseline.

Each context counts the zero and one bits that follow it. Counts are additive, so Spark aggregates them over the whole
corpus. The mixer and the adaptive probability map are trained online (predict, then update) in one pass over all
distinct events, weighted by frequency. Event shards are trained in parallel and the results are merged.
The model is frozen during scoring, so each text's score is independent of the other texts being scored.

Every context keeps exact counts, so the model grows with the corpus and is stored as a table. Short-context counters
are broadcast. Events are hash-partitioned by the shortest long context, which is a suffix of all longer ones, so each
shard holds every count its events need.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from celltrail.kernels.blocks import splitmix64_hash
from celltrail.llm.columns import (
    ArrayFunction,
    quoted_col,
    sliced_udf_with_setup,
    slice_batches,
    clean_text,
)
from celltrail.llm.kernels.arrays import to_list_array, reduce_segments, to_struct_array
from celltrail.llm.kernels.context_mixing import Contexts, Counters, Mixer
from celltrail.llm.kernels.texts import Texts, Words
from celltrail.llm.tables import (
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    checkpoint_table,
)
from celltrail.sources.scratch import release

SMOOTHING = 0.5
BATCH_BYTES = 3 << 20
EVENTS_PER_SHARD = 200_000
SHARDS_PER_PARTITION = 4
EVENTS_PER_BATCH = 4_096
FIRST_PASS_SCHEMA = (
    "n_words long, n_known long, evidence double, rare array<binary>, "
    "n_bytes long, bits double, rare_events array<long>"
)


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Texts.of(pc.ascii_lower(texts)).words()


def _count_events_and_tokens(
    docs: DataFrame, contexts: Contexts, text_col: str
) -> DataFrame:
    """Return ``event, token, count`` rows, with either ``event`` or ``token`` null. The empty token ends a text."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            words = _split_lowercase_words(batch["text"])
            events, counts = np.unique(contexts.events(words)[0], return_counts=True)
            yield pa.record_batch(
                {
                    "event": events,
                    "token": pa.nulls(len(events), pa.binary()),
                    "count": counts,
                }
            )
            tokens, counts = (
                pa.concat_arrays([words.values, pa.repeat(b"", len(batch))])
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                {
                    "event": pa.nulls(len(tokens), pa.int64()),
                    "token": tokens,
                    "count": counts,
                }
            )

    partial_counts = docs.select(clean_text(text_col).alias("text")).mapInArrow(
        count_batches, "event long, token binary, count long"
    )
    return partial_counts.groupBy("event", "token").agg(F.sum("count").alias("count"))


def _broadcast_short_counters(events: DataFrame, contexts: Contexts) -> Broadcast:
    """Build and broadcast the short-context counters from events with their older history bytes masked out."""
    masked_bits = 8 * (contexts.history - max(contexts.short, default=0))
    truncated = events.groupBy(
        shiftleft(shiftright("event", masked_bits), masked_bits)
    ).agg(F.sum("count"))
    with eager_shuffle_cleanup(events.sparkSession):
        suffixes, counts = (column.to_numpy() for column in truncated.toArrow().columns)
    counters = [
        Counters.of(order, contexts.history, suffixes, counts)
        for order in contexts.short
    ]
    return events.sparkSession.sparkContext.broadcast(counters)


def _shard_events(events: DataFrame, contexts: Contexts, n_shards: int) -> GroupedData:
    """Hash-partition events so that those sharing any long context are in the same shard."""
    shard_key = col("event")
    if contexts.long:
        shard_key = shiftright(shard_key, 8 * (contexts.history - contexts.long[0])) % (
            1 << 8 * contexts.long[0]
        )
    return events.withColumn("shard", pmod(xxhash64(shard_key), lit(n_shards))).groupBy(
        "shard"
    )


def _load_shard(
    shard: pa.Table, contexts: Contexts, short_counters: Broadcast
) -> tuple[np.ndarray, np.ndarray, list[Counters]]:
    """Return a shard's events, their counts and the counters for every context order."""
    events = shard["event"].to_numpy()
    counts = shard["count"].to_numpy()
    long_counters = [
        Counters.of(order, contexts.history, events, counts) for order in contexts.long
    ]
    return events, counts, short_counters.value + long_counters


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(EVENTS_PER_BATCH, len(values), EVENTS_PER_BATCH))


def _train_mixer(
    events: DataFrame, n_events: int, contexts: Contexts, short_counters: Broadcast
) -> Mixer:
    def train_shard(shard: pa.Table) -> pa.Table:
        events, counts, counters = _load_shard(shard, contexts, short_counters)
        mixer = Mixer(contexts)
        # Keep each context's outcomes together: an event carries its full count and would look certain in isolation.
        context_hashes = splitmix64_hash(
            (events % (1 << 8 * contexts.history)).view(np.uint64)
        )
        for batch_idx in _split_into_batches(np.lexsort((events, context_hashes))):
            mixer.learn(counters, events[batch_idx], counts[batch_idx])
        return pa.table(
            {
                "evidence": [
                    np.concatenate([learner.evidence() for learner in mixer.learners])
                ]
            }
        )

    merged = Mixer(contexts)
    if n_events:
        shards = _shard_events(events, contexts, math.ceil(n_events / EVENTS_PER_SHARD))
        shard_stats = shards.applyInArrow(train_shard, "evidence array<double>")
        sums = (
            shard_stats.select(posexplode("evidence"))
            .groupBy("pos")
            .agg(F.sum("col").alias("total"))
            .toArrow()
        )
        ends = np.cumsum([len(learner.evidence()) for learner in merged.learners])
        for learner, stats in zip(
            merged.learners,
            np.split(sums.sort_by("pos")["total"].to_numpy(), ends[:-1]),
        ):
            learner.adopt(stats)
    return merged


def _is_frequent(counts: DataFrame, max_rows: int) -> Column:
    """Return a predicate that selects up to ``max_rows`` of the most frequent rows.

    The count threshold comes from a histogram, because a top-k would send many rows through a single task.
    """
    bucket = floor(4 * log2("count"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    return bucket > next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > max_rows
        ),
        -1,
    )


def _score_first_pass(
    contexts: Contexts,
    priced: pd.Index,
    costs: np.ndarray,
    frequent: pa.Table,
    texts: pa.Array,
) -> pa.Array:
    """Compute each text's partial code length from frequent events and partial baseline from frequent words.

    The remaining rare events and words are returned for lookup in a second pass.
    """
    words = _split_lowercase_words(texts)
    events, offsets = contexts.events(words)
    cost_idx = priced.get_indexer(events)
    rare_event_idx = np.flatnonzero(cost_idx < 0)
    counts = (
        frequent["count"]
        .take(pc.index_in(words.values, frequent["token"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_word_idx = np.flatnonzero(counts == 0)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_known=reduce_segments(counts > 0, words.bounds),
        evidence=reduce_segments(np.log10(1 + counts / SMOOTHING), words.bounds),
        rare=to_list_array(
            words.values.take(rare_word_idx),
            np.searchsorted(rare_word_idx, words.bounds),
        ),
        n_bytes=np.diff(offsets),
        bits=reduce_segments(costs[cost_idx], offsets),
        rare_events=to_list_array(
            events[rare_event_idx], np.searchsorted(rare_event_idx, offsets)
        ),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A context-mixing language model with a unigram baseline.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    """

    mixer: Mixer
    short: Broadcast  # short-context counters
    events: DataFrame  # event, count
    vocabulary: DataFrame  # token, count
    n_events: int
    n_texts: int
    n_tokens: int
    n_types: int

    @classmethod
    def fit(
        cls, docs: DataFrame, contexts: Contexts = Contexts(), text_col: str = "text"
    ) -> "LanguageModel":
        """Train on the full text of every row.

        Nulls are treated as empty, duplicate rows all count, and an empty corpus gives 8 bits per byte.
        """
        counts = checkpoint_table(_count_events_and_tokens(docs, contexts, text_col))
        n_events, n_texts, n_tokens, n_types = counts.agg(
            count("event"),
            F.sum(when(length("token") == 0, col("count"))),
            F.sum(when(isnotnull("token"), col("count"))),
            count("token"),
        ).first()
        events, vocabulary = (
            counts.where(isnotnull(key)).select(key, "count")
            for key in ("event", "token")
        )
        short_counters = _broadcast_short_counters(events, contexts)
        mixer = _train_mixer(events, n_events, contexts, short_counters)
        return cls(
            mixer,
            short_counters,
            events,
            vocabulary,
            n_events,
            n_texts or 0,
            n_tokens or 0,
            n_types,
        )

    def _costs(self, events: DataFrame, n_rows: int) -> DataFrame:
        """Return ``event, cost`` for the rows flagged as ``wanted``.

        ``events`` has the columns ``event, count, wanted`` and must include all training events.
        """
        mixer, short_counters = self.mixer, self.short

        def score_shard(shard: pa.Table) -> pa.Table:
            events, _, counters = _load_shard(shard, mixer.contexts, short_counters)
            requested_events = np.sort(events[shard["wanted"].to_numpy()])
            costs = np.concatenate(
                [
                    mixer.cost(counters, batch)
                    for batch in _split_into_batches(requested_events)
                ]
            )
            return pa.table({"event": requested_events, "cost": costs})

        n_shards = max(
            math.ceil(n_rows / EVENTS_PER_SHARD),
            SHARDS_PER_PARTITION * get_shuffle_partitions(events),
        )
        return _shard_events(events, mixer.contexts, n_shards).applyInArrow(
            score_shard, "event long, cost double"
        )

    def _frequent_costs(self, max_events: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``max_events`` frequent training events and their costs, plus a zero cost for lookup misses."""
        costs_df = checkpoint_table(
            self._costs(
                self.events.withColumn("wanted", _is_frequent(self.events, max_events)),
                self.n_events,
            )
        )
        events, costs = (column.to_numpy() for column in costs_df.toArrow().columns)
        release(costs_df)
        return events, np.append(costs, 0)

    def _rare_bits(self, partial_scores: DataFrame) -> DataFrame:
        """Return ``row, rare_bits``, the code length of each row's rare events. Each distinct event is scored once."""
        occurrences = partial_scores.select(
            "row", explode("rare_events").alias("event")
        )
        distinct_events = checkpoint_table(occurrences.select("event").distinct())
        requested_events = distinct_events.withColumns(
            {"count": lit(0), "wanted": lit(True)}
        )
        events = self.events.withColumn("wanted", lit(False)).unionByName(
            requested_events
        )
        costs = checkpoint_table(
            self._costs(events, self.n_events + distinct_events.count())
        )
        bits = checkpoint_table(
            occurrences.join(costs, "event")
            .groupBy("row")
            .agg(F.sum("cost").alias("rare_bits"))
        )
        release(distinct_events, costs)
        return bits

    def score(
        self,
        docs: DataFrame,
        frequent_words: int = 400_000,
        doc_id_col: str = "doc_id",
        text_col: str = "text",
        frequent_events: int = 2_000_000,
    ) -> DataFrame:
        """Score each row of ``docs``, returning its ``doc_id`` and:

        - ``score`` (the model's log10 probability of the text) and ``bits_per_byte`` (end-of-text counts as a byte);
        - ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability under a unigram
          model with add-0.5 smoothing and one extra type for all out-of-vocabulary words.

        At most ``frequent_words`` words and the costs of ``frequent_events`` events are broadcast. The rest are looked
        up with joins, so neither limit affects the results. Null texts are treated as empty, null and duplicate ids are
        preserved, other columns are ignored, and empty input gives an empty result.
        """
        contexts = self.mixer.contexts
        words = (
            self.vocabulary.where(_is_frequent(self.vocabulary, frequent_words))
            .toArrow()
            .combine_chunks()
        )
        lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
            (*self._frequent_costs(frequent_events), words)
        )

        def build_scorer() -> ArrayFunction:
            events, costs, words = lookup_broadcast.value
            return partial(
                _score_first_pass, contexts, pd.Index(events, copy=False), costs, words
            )

        first_pass_udf = sliced_udf_with_setup(
            build_scorer, FIRST_PASS_SCHEMA, BATCH_BYTES
        )
        first_pass_df = docs.select(
            quoted_col(doc_id_col).alias("doc_id"),
            inline(array(first_pass_udf(clean_text(text_col)))),
        )
        partial_scores = checkpoint_table(
            first_pass_df.withColumn("row", monotonically_increasing_id())
        )
        lookup_broadcast.destroy()
        rare_bits = self._rare_bits(partial_scores)

        log_ratio_to_unknown = log10(1 + col("count") / SMOOTHING)
        rare_word_scores = (
            partial_scores.select("row", explode("rare").alias("token"))
            .join(self.vocabulary, "token")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log_ratio_to_unknown).alias("rare_evidence"),
            )
        )
        n_tokens = col("n_words") + 1
        n_known = col("n_known") + col("rare_known") + min(self.n_texts, 1)
        total_log_ratio = (
            col("evidence")
            + col("rare_evidence")
            + math.log10(1 + self.n_texts / SMOOTHING)
        )
        unknown_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_types + 1))
        )
        scores = checkpoint_table(
            partial_scores.join(rare_word_scores, "row", "left")
            .join(rare_bits, "row", "left")
            .fillna(0, ["rare_known", "rare_evidence", "rare_bits"])
            .withColumn("bits", col("bits") + col("rare_bits"))
            .select(
                "doc_id",
                n_tokens.alias("n_tokens"),
                n_known.alias("n_known"),
                (n_tokens * unknown_log_prob + total_log_ratio).alias("base_score"),
                (col("bits") * -math.log10(2)).alias("score"),
                (col("bits") / col("n_bytes")).alias("bits_per_byte"),
            )
        )
        release(partial_scores, rare_bits)
        return scores
