"""Read and write CSV files with headers: raw call record exports, the workday extract and job results."""

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    regexp_count,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from celltrail.functions.csv_lines import UNCLOSED_QUOTE_PATTERN
from celltrail.functions.parsing import fully_matches
from celltrail.sources.schemas import EXTRACT_SCHEMA, RECORD_COLUMNS
from celltrail.sources.storage import path_of_uri
from celltrail.sources.text_files import extract_file_headers, with_line_metadata

MAX_LAYOUTS = 256

# Dialect shared by all CSV files: header row, backslash escapes, leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\\",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_call_records(
    spark: SparkSession, path: str, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Read the given raw call record columns (all 21 by default) as strings, treating empty strings as null."""
    return read_csv(
        spark, path, StructType([StructField(name, StringType()) for name in columns])
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a workday extract, restoring the types of its coordinate, timestamp and weekday columns."""
    return read_csv(spark, path, StructType.fromDDL(EXTRACT_SCHEMA))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema``, resolving each to its first case-insensitive match in each file's header.

    Files are prescanned as plain text. Those with quoted line breaks are then read by one task each, while the rest
    remain splittable. Missing columns and unclosed quotes raise an error, since either would cause data loss.
    """
    files_by_layout = _prescan_files(spark, path, schema.names[0]).groupBy(
        "header", "spans_lines", "is_cut"
    )
    layouts = files_by_layout.agg(collect_list("file_name")).take(MAX_LAYOUTS + 1)
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(
            f"the files at {path} have over {MAX_LAYOUTS} different headers"
        )
    dfs = []
    for header, is_multiline, has_unclosed_quote, files in layouts:
        if has_unclosed_quote:
            raise ValueError(
                f"{files[0]} has a quote that is never closed; ingest-files sets such lines aside"
            )
        reader = spark.read.schema(
            _schema_from_header(header, schema, files[0])
        ).options(**CSV_OPTIONS)
        if is_multiline:
            reader = reader.options(
                multiLine=True, unescapedQuoteHandling="RAISE_ERROR"
            )
        dfs.append(
            reader.csv(
                path if len(layouts) == 1 else list(map(path_of_uri, files))
            ).select(*schema.names)
        )
    return reduce(DataFrame.union, dfs) if dfs else spark.createDataFrame([], schema)


def _prescan_files(spark: SparkSession, path: str, column_name: str) -> DataFrame:
    """Return each file's ``header`` and flag multiline records (``spans_lines``) and unclosed quotes (``is_cut``)."""
    lines_df = with_line_metadata(spark.read.text(path).filter(trim("value") != ""))
    has_quotes = col("line").contains('"')
    has_open_quote = (has_quotes & fully_matches("line", UNCLOSED_QUOTE_PATTERN)).cast(
        "int"
    )
    quote_count = when(
        has_quotes, regexp_count(regexp_replace("line", r"\\.", ""), lit('"'))
    )
    return extract_file_headers(
        lines_df, column_name, open_ends=has_open_quote, quotes=quote_count
    ).selectExpr(
        "file_name",
        "header",
        "open_ends > 0 AS spans_lines",
        "open_ends > 0 AND quotes % 2 = 1 AS is_cut",
    )


def _schema_from_header(header: str, schema: StructType, file_name: str) -> StructType:
    """Build a read schema in header order, using placeholder names for unused columns."""
    required = {field.name: field for field in schema}
    names = next(csv.reader([header.lower()], escapechar="\\"))
    fields = [
        required.pop(name, StructField(f"_unused_{index}", StringType()))
        for index, name in enumerate(names)
    ]
    if required:
        raise ValueError(f"the header of {file_name} lacks {next(iter(required))}")
    return StructType(fields)


def read_written_csv(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read back :func:`write_csv` output. No prescan is needed: the schema is known and each file fits in one task."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, gzip: bool = False
) -> None:
    """Write CSV, failing if the path exists. With ``single_file``, one task writes but upstream stages stay parallel."""
    options = CSV_OPTIONS | GZIP_OPTIONS if gzip else CSV_OPTIONS
    (df.repartition(1) if single_file else df).write.mode("errorifexists").options(
        **options
    ).csv(path)
