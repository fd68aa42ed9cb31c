"""Write pages to WARC archives and read them back, reassembling segmented records.

A long record is split into a first segment and continuation records, which may appear in any order and in different
archives. The reader groups continuations by origin ID, sorts them by segment number, and validates that none is missing
and that the total length matches the declared length. Only then does it strip the HTTP header and decode the chunked
transfer encoding.
"""

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from celltrail.llm.columns import (
    SLICE_BYTES,
    quoted_col,
    slice_batches,
    sliced_udf,
    clean_text,
)
from celltrail.llm.kernels import warc_records
from celltrail.llm.kernels.arrays import to_struct_array
from celltrail.llm.tables import eager_shuffle_cleanup, checkpoint_table
from celltrail.operators.skew import salted_join
from celltrail.sources.scratch import release
from celltrail.sources.storage import join_path, list_names, publish, require_absent

GZIP_MAGIC = b"\x1f\x8b"
MAX_RECORD_BYTES = 1 << 24

# Header fields extracted by the reader, keyed by column name
TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
    "origin": "warc-segment-origin-id",
}
NUMBER_FIELDS = {
    "page_id": "page-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
PHYSICAL_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["archive", *TEXT_FIELDS], "string")
    | dict.fromkeys(NUMBER_FIELDS, "int64")
    | {"block": "binary"}
)
CONTENT_SCHEMA = "payload binary, payload_digest string, problem string"


@dataclass(frozen=True)
class FramingConfig:
    segment_bytes: int = (
        8_192  # maximum block size per record; the rest goes into continuation records
    )
    chunk_bytes: int = 2_048  # HTTP chunk size
    archive_bytes: int = 64 << 20  # maximum total block size per archive

    def __post_init__(self) -> None:
        if (
            not 0 < self.segment_bytes <= min(self.archive_bytes, MAX_RECORD_BYTES // 2)
            or self.chunk_bytes < 1
        ):
            raise ValueError(
                "chunks and segments must not be empty, and a segment must fit an archive and 8 MiB"
            )


def _record_id(page_key: Column, content_hash: Column) -> Column:
    """Build a name-based UUID, so revisits can derive their response's ID without a lookup and retries are idempotent."""
    hex_digest = md5(concat(to_json(page_key), F.hex(content_hash)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_records(
    page: dict, framing: FramingConfig, date: str
) -> Iterator[bytes]:
    is_revisit = page["response_id"] not in (None, page["record_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and warc_records.escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(page['payload'])}",
        "Content-Type": warc_records.HTTP_RESPONSE,
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Refers-To": page["response_id"],
            "WARC-Profile": warc_records.REVISIT_PROFILE,
        }
        block = warc_records.HTTP_HEAD
    else:
        block = warc_records.build_chunked_response(
            page["payload"], framing.chunk_bytes
        )
    return warc_records.segment_record(fields, block, framing.segment_bytes)


def _build_gzip_members(
    batches: Iterator[pa.RecordBatch], framing: FramingConfig, date: str
) -> Iterator[pa.RecordBatch]:
    """Gzip each record, omitting the member's last byte (the high byte of its size, which is zero below 16 MiB)."""
    for batch in slice_batches(batches, "payload"):
        records = [
            record
            for page in batch.to_pylist()
            for record in _build_page_records(page, framing, date)
        ]
        if max(map(len, records)) >= MAX_RECORD_BYTES:
            raise ValueError(
                "a URL of several megabytes does not fit a record's header"
            )
        yield pa.record_batch(
            {"member": [gzip.compress(record, 1, mtime=0)[:-1] for record in records]}
        )


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    framing: FramingConfig = FramingConfig(),
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one logical record per page to ``*.warc.gz`` archives. The output directory must not already exist.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID (then URL) is
    written as the response and the rest as revisit records. Null HTML is treated as empty. A null ID or URL is omitted
    from the header and sorts lowest. Control characters and spaces in URLs are percent-encoded. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces no records.
    """
    spark = pages.sparkSession
    require_absent(spark, path)
    page_key = struct(
        quoted_col(page_id).cast("long").alias("page_id"),
        make_valid_utf8(quoted_col(url)).alias("url"),
    )
    payload = clean_text(html).cast("binary")
    hashed_df = pages.select(
        page_key.alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    responses = checkpoint_table(
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("response"), count("*").alias("pages"))
        .where("pages > 1")
        .select(
            "content", _record_id(col("response"), col("content")).alias("response_id")
        )
    )
    records = salted_join(hashed_df, responses, ["content"], "left").select(
        "page.*",
        "payload",
        "response_id",
        _record_id(col("page"), col("content")).alias("record_id"),
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = records.mapInArrow(
        partial(_build_gzip_members, framing=framing, date=date), "member binary"
    )
    # Spark's text writer commits each task once on any file system. Its line separator restores each member's last byte.
    writer = members.select(col("member").cast("string")).write
    with eager_shuffle_cleanup(spark):
        writer.option(
            "maxRecordsPerFile", framing.archive_bytes // framing.segment_bytes
        ).text(path, "none", "\0")
    release(responses)
    for name in list_names(spark, path):
        if name.endswith(".txt"):
            publish(
                spark,
                join_path(path, name),
                join_path(path, name.removesuffix(".txt") + ".warc.gz"),
            )


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _read_physical_records(
    batches: Iterator[pa.RecordBatch], continuations: bool
) -> Iterator[pa.RecordBatch]:
    """Parse archives, yielding their continuation records if ``continuations`` is true and all other records if not."""
    rows, buffered_bytes = [], 0
    for archive in (
        file
        for batch in slice_batches(batches, "content")
        for file in batch.to_pylist()
    ):
        stream = io.BytesIO(archive["content"])
        if archive["content"].startswith(GZIP_MAGIC):
            stream = gzip.open(stream)
        for fields, block in warc_records.parsed(stream):
            if (
                fields.get("warc-type") == "continuation" and block is not None
            ) != continuations:
                continue
            row = {column: fields.get(name) for column, name in TEXT_FIELDS.items()}
            row |= {
                column: _parse_int64(fields.get(name, ""))
                for column, name in NUMBER_FIELDS.items()
            }
            rows.append(row | {"archive": archive["path"], "block": block})
            buffered_bytes += len(block or b"") + 256
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, PHYSICAL_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, PHYSICAL_RECORD_SCHEMA)


def _reassemble_segments(
    first_segments: DataFrame, continuations: DataFrame
) -> DataFrame:
    """Return first segments with their reassembled ``block`` and any ``problem``, plus one row per missing origin."""
    segments = sort_array(
        collect_set(struct("number", col("block").cast("string").alias("bytes")))
    )
    continuations_by_origin = continuations.groupBy(
        col("origin").alias("record_id")
    ).agg(segments.alias("rest"), F.max("total_length").alias("stated_length"))
    block = concat("block", array_join("rest.bytes", "").cast("binary"))
    segment_numbers = array_prepend("rest.number", col("number"))
    in_sequence = segment_numbers == sequence(
        lit(1).cast("long"), size(segment_numbers)
    )
    problem = (
        when(isnull("block"), "missing first segment")
        .when(isnull("stated_length") | ~in_sequence, "missing or conflicting segment")
        .when(length(block) != col("stated_length"), "wrong total length")
    )
    return first_segments.join(
        continuations_by_origin, "record_id", "full"
    ).withColumns({"block": block, "problem": problem})


def _extract_content(record: dict) -> tuple[bytes | None, str | None, str | None]:
    """Return a logical record's payload, payload digest and validation error, if any."""
    algorithm, _, expected_digest = (record["stated_digest"] or "").partition(":")
    expected_digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    if record["problem"] or record["record_type"] == "revisit":
        return None, expected_digest, record["problem"]
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    try:
        payload = (
            warc_records.extract_response_payload(record["block"])
            if is_http
            else record["block"]
        )
    except ValueError as error:
        return None, expected_digest, str(error)
    digest = warc_records.payload_digest(payload)
    return (
        payload,
        digest,
        None if expected_digest in (None, digest) else "wrong payload digest",
    )


def _extract_content_batch(records: pa.Array) -> pa.Array:
    payloads, digests, problems = zip(*map(_extract_content, records.to_pylist()))
    return to_struct_array(
        payload=pa.array(payloads, pa.binary()),
        payload_digest=pa.array(digests, pa.string()),
        problem=pa.array(problems, pa.string()),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one row per logical record: ``archive, record_id,
    record_type, url, date, page_id, refers_to, payload, payload_digest, problem``.

    A revisit has no payload; ``refers_to`` is the record ID of its response. Nothing is dropped silently: an incomplete
    or corrupt record, or the unreadable remainder of an archive, produces a row with ``problem`` set. Duplicate
    segments count once. Each task holds one compressed archive in memory at a time. Archives are scanned once for
    unsegmented records and twice for segments, so that only the segments need to be shuffled.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    records, continuations = (
        archives.mapInArrow(
            partial(_read_physical_records, continuations=read_continuations),
            from_arrow_schema(PHYSICAL_RECORD_SCHEMA),
        )
        for read_continuations in (False, True)
    )
    is_segment = isnotnull("number") & isnotnull("block")
    unsegmented_df = records.where(~is_segment).withColumn(
        "problem", when(isnull("block"), "damaged archive")
    )
    logical_records = unsegmented_df.union(
        _reassemble_segments(records.where(is_segment), continuations).select(
            *unsegmented_df.columns
        )
    )
    record = struct("block", "record_type", "content_type", "stated_digest", "problem")
    header_cols = [
        "archive",
        "record_id",
        "record_type",
        "url",
        "date",
        "page_id",
        "refers_to",
    ]
    return logical_records.select(
        *header_cols,
        inline(array(sliced_udf(_extract_content_batch, CONTENT_SCHEMA)(record))),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, problem`` per :func:`read_warc` row.

    A revisit gets the size and digest of its response's payload, and ``refers_to`` becomes that response's page ID.
    """
    records_with_size = records.withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    metadata_df = checkpoint_table(
        records_with_size.drop("archive", "url", "date", "payload")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = metadata_df.where(isnotnull("payload_bytes")).groupBy(
        col("record_id").alias("refers_to")
    )
    response_lookup = responses.agg(
        F.max(struct("page_id", "payload_bytes", "payload_digest")).alias("response")
    )
    revisits = salted_join(
        metadata_df.where(is_revisit), response_lookup, ["refers_to"], "left"
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        col("response.page_id").alias("refers_to"),
        coalesce("problem", when(isnull("response"), "missing response")).alias(
            "problem"
        ),
    )
    return revisits.unionByName(
        metadata_df.where(~is_revisit).drop("record_id", "refers_to"),
        allowMissingColumns=True,
    )
