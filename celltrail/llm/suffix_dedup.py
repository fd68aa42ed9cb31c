"""Exact substring deduplication: remove passages found in an earlier document, using suffix sorting.

Column-wise suffix sorting takes one pass per symbol of the longest string, so it suits many short strings. The corpus
is therefore split into short overlapping chunks, partitioned so that identical windows always land in the same bucket.
Each bucket builds the Burrows-Wheeler transform and longest common prefix (LCP) array of its own chunks. Hashes are
only used for partitioning; windows are always compared by their bytes.

1. Shuffle the anchors without their text. An anchor unique to one document cannot be part of a repeated window.
2. Shuffle the chunks around all other anchors. Deduplicate the chunks, keeping the smallest document ID of each,
   and sort the suffixes of all distinct chunks that share an anchor.
3. In each run of suffixes that share a window, mark all except those with the smallest document ID as duplicates.
4. Merge the duplicate spans of each document and remove them from its text.

A hot anchor, one shared by very many documents, would overload its bucket. Its windows are instead partitioned
individually by their own hashes, and partially deduplicated before the shuffle.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    octet_length,
    struct,
    when,
    xxhash64,
)

from celltrail.kernels.blocks import splitmix64_hash
from celltrail.llm.columns import (
    unique_column_name,
    quoted_col,
    id_sort_key,
    columns_except,
    slice_batches,
    sliced_udf,
    clean_text,
)
from celltrail.llm.kernels.anchors import TextChunker, hash_windows
from celltrail.llm.kernels.arrays import (
    among,
    to_list_array,
    find_duplicate_indices,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    records,
    to_struct_array,
    merge_spans,
)
from celltrail.llm.kernels.bwt import END_MARKER, sort_suffixes
from celltrail.llm.kernels.texts import Texts, to_binary_array, factorise
from celltrail.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    packed,
    per_bucket,
    unpack_records,
)
from celltrail.llm.tables import get_shuffle_partitions, checkpoint_table
from celltrail.operators.skew import salted_join
from celltrail.sources.scratch import release, temporary_folder
from celltrail.sources.storage import resolve_hadoop_path

BATCH_BYTES = 4 << 20
CHUNKS_PER_BATCH = 1 << 17
SAMPLES_PER_HOT_ANCHOR = 16
MAX_HOT_ANCHORS = 1 << 20

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
ANCHOR_DTYPE = np.dtype([("text_hash", "<i8"), ("hash", "<u4")])
SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


@dataclass(frozen=True)
class PartitionConfig:
    """Settings for partitioning the search across tasks. They do not affect the result."""

    bucket_bytes: int = 4 << 20  # corpus bytes per bucket
    crowd: int = (
        10_000  # hot anchor threshold: documents per anchor before its windows are partitioned individually
    )


def _merge_spans_per_row(spans: np.ndarray) -> np.ndarray:
    spans = spans.take(np.lexsort((spans["start"], spans["text_hash"], spans["id"])))
    is_row_start = is_run_start(spans["id"], spans["text_hash"])
    row_offsets = (np.cumsum(is_row_start) - 1) << 32
    starts, ends = merge_spans(row_offsets + spans["start"], row_offsets + spans["end"])
    rows = spans[is_row_start].take(starts >> 32)
    return records(
        SPAN_DTYPE,
        rows["id"],
        rows["text_hash"],
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
    )


def _deduplicate_strings(
    symbols: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's string ID, and each distinct string's representative chunk index and smallest document ID."""
    string_ids = factorise(
        to_binary_array(symbols.ravel(), np.arange(len(symbols) + 1) * symbols.shape[1])
    )
    unique_idx = np.empty(string_ids.max() + 1, np.int64)
    unique_idx[string_ids] = np.arange(len(string_ids))
    min_doc_ids = doc_ids[unique_idx]
    np.minimum.at(min_doc_ids, string_ids, doc_ids.copy())
    return string_ids, unique_idx, min_doc_ids


def _deduplicate_anchors(anchors: np.ndarray) -> np.ndarray:
    anchors = anchors.take(np.lexsort((anchors["hash"], anchors["text_hash"])))
    return anchors.compress(is_run_start(anchors["hash"], anchors["text_hash"]))


def _anchor_keys(row_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack a batch row index with the low 32 bits of an anchor hash. A collision only shuffles an unneeded chunk."""
    return row_idx << 32 | hashes.astype(np.uint32)


@dataclass(frozen=True)
class _ExecutorSteps:
    """Executor-side steps, defined in execution order."""

    cutter: TextChunker
    buckets: int
    crowded: np.ndarray  # sorted hashes of the hot anchors
    folder: str  # PyArrow URI of the directory for the sort passes' temporary files

    @property
    def piece(self) -> np.dtype:
        return np.dtype(
            [
                ("span", SPAN_DTYPE),
                ("hash", "<u4"),
                ("letters", "u1", self.cutter.width),
            ]
        )

    def _dealt(self, items: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        return packed(
            items, (hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(self.buckets)
        )

    def _dealt_by_row(self, spans: np.ndarray) -> pa.RecordBatch:
        spans = _merge_spans_per_row(spans)
        return self._dealt(
            spans, splitmix64_hash((spans["id"] ^ spans["text_hash"]).view(np.uint64))
        )

    def deal_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            texts = Texts.of(batch["text"])
            starts, _, hashes = self.cutter.pieces(texts)
            row_idx = texts.rows_at(starts)
            order = np.argsort(_anchor_keys(row_idx, hashes))
            unique_idx = order[
                is_run_start(row_idx[order], hashes[order])
                & ~among(hashes[order], self.crowded)
            ]
            yield self._dealt(
                records(
                    ANCHOR_DTYPE,
                    batch["text_hash"].to_numpy()[row_idx[unique_idx]],
                    hashes[unique_idx],
                ),
                hashes[unique_idx],
            )

    def find_shared(self, packed_records: pa.Table) -> pa.Table:
        anchors = unpack_records(packed_records, ANCHOR_DTYPE)
        shared_anchors = _deduplicate_anchors(
            anchors.take(find_duplicate_indices(anchors["hash"]))
        )
        return pa.table(self._dealt(shared_anchors, shared_anchors["text_hash"].copy()))

    def list_shared(self, packed_records: pa.Table) -> pa.Table:
        anchors = _deduplicate_anchors(unpack_records(packed_records, ANCHOR_DTYPE))
        group_starts = np.flatnonzero(is_run_start(anchors["text_hash"]))
        shared_hashes = to_binary_array(
            anchors["hash"].copy().view(np.uint8),
            4 * np.append(group_starts, len(anchors)),
        )
        return pa.table(
            {"text_hash": anchors["text_hash"][group_starts], "shared": shared_hashes}
        )

    def _wanted(
        self, texts: Texts, shared_hashes: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield starts, ends and partition hashes for chunks around shared anchors, then for windows of hot anchors."""
        starts, ends, hashes = self.cutter.pieces(texts)
        shared_keys = _anchor_keys(
            offsets_to_segment_ids(shared_hashes.bounds // 4),
            shared_hashes.data.view(np.uint32),
        )
        is_hot = among(hashes, self.crowded)
        chunk_idx = np.flatnonzero(
            among(_anchor_keys(texts.rows_at(starts), hashes), shared_keys) & ~is_hot
        )
        for offset in range(0, len(chunk_idx), CHUNKS_PER_BATCH):
            selected = chunk_idx[offset : offset + CHUNKS_PER_BATCH]
            yield starts[selected], ends[selected], hashes[selected]
        starts, ends = merge_spans(
            starts[is_hot], ends[is_hot] - self.cutter.window + 1
        )
        window_starts = concat_ranges(starts, ends - starts)
        for offset in range(0, len(window_starts), CHUNKS_PER_BATCH):
            selected = window_starts[offset : offset + CHUNKS_PER_BATCH]
            yield selected, selected + self.cutter.window, hash_windows(
                texts.data, selected, self.cutter.window
            )

    def deal_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign chunks to buckets, deduplicating them within each batch.

        Among identical chunks, only those with the smallest ID need to be shuffled. The rest are known duplicates and
        are flagged as ``settled``. Identical chunks at most one window apart, as in periodic text, are sent as a single
        span because their duplicate spans would be merged anyway.
        """
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            texts = Texts.of(batch["text"])
            for starts, ends, hashes in self._wanted(
                texts, Texts.of(batch["shared"].fill_null(b""))
            ):
                row_idx, symbols = texts.rows_at(starts), self.cutter.letters(
                    texts, starts, ends
                )
                doc_keys = (
                    batch[name].to_numpy()[row_idx] for name in ("id", "text_hash")
                )
                spans = records(
                    SPAN_DTYPE,
                    *doc_keys,
                    starts - texts.bounds[row_idx],
                    ends - texts.bounds[row_idx],
                )
                string_ids, _, min_doc_ids = _deduplicate_strings(symbols, spans["id"])
                is_duplicate = min_doc_ids[string_ids] < spans["id"]

                shuffle_idx = np.flatnonzero(~is_duplicate)[
                    np.argsort(string_ids[~is_duplicate], kind="stable")
                ]
                is_span_start = is_run_start(
                    string_ids[shuffle_idx], row_idx[shuffle_idx]
                ) | (np.diff(starts[shuffle_idx], prepend=0) > self.cutter.window)
                first_idx = shuffle_idx[is_span_start]
                last_idx = shuffle_idx[np.roll(is_span_start, -1)]
                chunks = records(
                    self.piece,
                    spans.take(first_idx),
                    hashes[first_idx],
                    symbols[first_idx],
                )
                chunks["span"]["end"] = spans["end"][last_idx]
                outputs = {
                    True: self._dealt_by_row(spans[is_duplicate]),
                    False: self._dealt(chunks, hashes[first_idx]),
                }
                for is_resolved, packed_records in outputs.items():
                    yield packed_records.append_column(
                        "settled", pa.repeat(is_resolved, len(packed_records))
                    )

    def _first_holders(
        self, symbols: np.ndarray, min_doc_ids: np.ndarray
    ) -> np.ndarray:
        """For each string and offset, return the smallest ID of a document containing the window that starts there."""
        filesystem, temp_dir = FileSystem.from_uri(self.folder)
        stride = self.cutter.width + 1
        longest_first = np.argsort(np.count_nonzero(symbols == END_MARKER, axis=1))
        blocks = sort_suffixes(
            symbols[longest_first], filesystem, f"{temp_dir}/{uuid.uuid4().hex}-"
        )
        windows = np.concatenate(
            [block[block["suffix"] % stride < self.cutter.reach] for block in blocks]
        )
        string_ids = longest_first[windows["suffix"] // stride]
        offsets = windows["suffix"] % stride
        run_starts = np.flatnonzero(windows["common"] < self.cutter.window)
        window_min_ids = np.full(
            (len(symbols), self.cutter.reach), np.iinfo(np.int64).max
        )
        window_min_ids[string_ids, offsets] = np.minimum.reduceat(
            min_doc_ids[string_ids], run_starts
        ).repeat(np.diff(run_starts, append=len(string_ids)))
        return window_min_ids

    def mark_repeats(self, packed_records: pa.Table) -> pa.Table:
        chunks = unpack_records(packed_records, self.piece)
        spans = chunks["span"]
        string_ids, unique_idx, min_doc_ids = _deduplicate_strings(
            chunks["letters"], spans["id"]
        )
        symbols = chunks["letters"][unique_idx]
        window_min_ids = np.tile(min_doc_ids[:, None], self.cutter.reach)
        candidate_idx = find_duplicate_indices(
            chunks["hash"][unique_idx]
        )  # a string with a unique anchor shares no window
        if len(candidate_idx):
            window_min_ids[candidate_idx] = self._first_holders(
                symbols[candidate_idx], min_doc_ids[candidate_idx]
            )
        is_duplicate = window_min_ids[string_ids] < spans["id"][:, None]
        chunk_idx, offsets = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        spans = spans.take(chunk_idx[::2])
        window_counts = (
            np.count_nonzero(symbols != END_MARKER, axis=1) - self.cutter.window + 1
        )
        spans["end"] -= np.maximum(
            window_counts[string_ids[chunk_idx[::2]]] - offsets[1::2], 0
        )
        spans["start"] += offsets[::2]
        return pa.table(self._dealt_by_row(spans))

    def list_spans(self, packed_records: pa.Table) -> pa.Table:
        spans = _merge_spans_per_row(unpack_records(packed_records, SPAN_DTYPE))
        group_starts = np.flatnonzero(is_run_start(spans["id"], spans["text_hash"]))
        span_lists = to_list_array(
            to_struct_array(start=spans["start"].copy(), end=spans["end"].copy()),
            np.append(group_starts, len(spans)),
        )
        return pa.table(
            {
                "id": spans["id"][group_starts],
                "text_hash": spans["text_hash"][group_starts],
                "spans": span_lists,
            }
        )


def _find_hot_anchors(
    corpus: DataFrame, chunker: TextChunker, hot_threshold: int
) -> np.ndarray:
    """Return the anchors in roughly ``hot_threshold`` or more documents, up to the ``MAX_HOT_ANCHORS`` most frequent.

    Sampling is sufficient because hot anchors only affect how windows are partitioned.
    """

    def extract_anchor_hashes(array: pa.Array) -> pa.Array:
        texts = Texts.of(array)
        starts, _, hashes = chunker.pieces(texts)
        return to_list_array(
            hashes.view(np.int64), np.searchsorted(starts, texts.bounds)
        )

    fraction = min(1.0, SAMPLES_PER_HOT_ANCHOR / hot_threshold)
    anchors = array_distinct(sliced_udf(extract_anchor_hashes, "array<long>")("text"))
    counts = (
        corpus.sample(fraction, seed=1)
        .select(explode(anchors).alias("hash"))
        .groupBy("hash")
        .count()
    )
    hot_anchors = (
        counts.filter(col("count") >= hot_threshold * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["hash"].to_numpy().view(np.uint64))


def _find_repeated_spans(
    corpus: DataFrame, chunker: TextChunker, layout: PartitionConfig
) -> DataFrame:
    """Return checkpointed ``id, text_hash, spans`` for the ``id, text_hash, text`` rows that have repeated spans."""
    spark = corpus.sparkSession
    total_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // layout.bucket_bytes + 1,
        min(get_shuffle_partitions(corpus), total_bytes >> 17),
    )
    with temporary_folder(spark) as temp_dir:
        filesystem, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        temp_uri = (
            filesystem.makeQualified(hadoop_path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://")
        )
        steps = _ExecutorSteps(
            chunker,
            num_buckets,
            _find_hot_anchors(corpus, chunker, layout.crowd),
            temp_uri,
        )

        anchors = corpus.drop("id").mapInArrow(
            steps.deal_anchors, PACKED_RECORDS_SCHEMA
        )
        shared_anchors = per_bucket(anchors, steps.find_shared, PACKED_RECORDS_SCHEMA)
        anchors_by_text = checkpoint_table(
            per_bucket(
                shared_anchors, steps.list_shared, "text_hash long, shared binary"
            )
        )
        # Joining on the text hash colocates identical texts so they are deduplicated in one batch. Hot keys are salted.
        joined_df = salted_join(corpus, anchors_by_text, ["text_hash"], "left")
        chunks = checkpoint_table(
            joined_df.mapInArrow(
                steps.deal_pieces, f"{PACKED_RECORDS_SCHEMA}, settled boolean"
            )
        )
        unresolved_df, resolved_df = (
            chunks.filter(col("settled") == flag).drop("settled")
            for flag in (False, True)
        )
        # Sorting is expensive relative to the data size, so set the partition count to prevent AQE coalescing.
        repartitioned_df = unresolved_df.repartition(
            min(num_buckets, 2 * get_shuffle_partitions(corpus)), "bucket"
        )
        duplicate_spans = per_bucket(
            repartitioned_df, steps.mark_repeats, PACKED_RECORDS_SCHEMA
        ).union(resolved_df)
        spans = checkpoint_table(
            per_bucket(
                duplicate_spans,
                steps.list_spans,
                f"id long, text_hash long, spans {SPANS_SCHEMA}",
            )
        )
    release(anchors_by_text, chunks)
    return spans


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    layout: PartitionConfig = PartitionConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "repeated_spans",
) -> DataFrame:
    """Add a column of the maximal half-open byte ranges covered by substrings of ``min_bytes`` bytes that also occur
    in a document with a smaller ID. Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty. Rows with the same ID, including duplicate rows, are not matched against each other
    and are all returned. Null IDs sort last. An existing ``output`` column is replaced, other columns are unchanged,
    and empty input produces an empty result. The shared directory must be on a file system that PyArrow supports.
    """
    if not 8 <= min_bytes <= 160:
        raise ValueError("min_bytes must lie between 8 and 160")
    join_keys = {"id": id_sort_key(doc_id), "text_hash": xxhash64(quoted_col(text))}
    corpus = docs.select(
        *(value.alias(name) for name, value in join_keys.items()),
        clean_text(text).alias("text"),
    )
    match_col = unique_column_name(docs, f"{output.lower()}_found")
    spans = _find_repeated_spans(corpus, TextChunker(min_bytes), layout).select(
        struct("*").alias(match_col)
    )
    joined_df = docs.join(
        spans,
        [value == quoted_col(match_col)[name] for name, value in join_keys.items()],
        "left",
    )
    spans_or_empty = coalesce(
        quoted_col(match_col)["spans"], F.array().cast(SPANS_SCHEMA)
    )
    return joined_df.select(
        *columns_except(docs, [output.lower()]), spans_or_empty.alias(output)
    )


def _iter_retained_parts(rows: pa.StructArray) -> Iterator[list[bytes]]:
    for content, spans in zip(rows.field(0).to_pylist(), rows.field(1).to_pylist()):
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(content),
        ]
        yield [
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the text's UTF-8 bytes with the sorted ``spans`` removed. This may split a multi-byte character."""

    def concat_retained_parts(rows: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _iter_retained_parts(rows)), pa.binary())

    return sliced_udf(concat_retained_parts, "binary")(
        struct(text.cast("binary"), spans)
    )


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove every character that overlaps one of the sorted byte ``spans`` from the text."""

    def concat_retained_parts(rows: pa.Array) -> pa.Array:
        texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_retained_parts(rows)
        )
        return pa.array(texts, pa.string())

    return sliced_udf(concat_retained_parts, "string")(
        struct(text.cast("binary"), spans)
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    layout: PartitionConfig = PartitionConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the passages found by :func:`with_repeated_spans` from each text, preserving all rows and null texts."""
    spans_col = unique_column_name(docs, "spans")
    deduplicated_text = when(
        quoted_col(text).isNotNull(),
        remove_text_spans(clean_text(text), col(spans_col)),
    )
    return (
        with_repeated_spans(docs, min_bytes, layout, doc_id, text, spans_col)
        .withColumn(text, deduplicated_text)
        .drop(spans_col)
    )
