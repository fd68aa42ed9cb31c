"""Validate and split individual lines of the CSV exports.

``from_csv`` silently accepts lines truncated inside a quoted field. These patterns detect such lines so they can be
quarantined. Possessive quantifiers keep matching time linear on very long values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from celltrail.functions.columns import ColumnOrName, column
from celltrail.functions.parsing import fully_matches

# A field is either fully quoted, with inner quotes and backslashes backslash-escaped, or has no quotes or commas.
FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\["\\])*+"|[^",]*+)'
# Zero or more fields, matched as permissively as Spark parses them, followed by an unterminated quoted field.
UNCLOSED_QUOTE_PATTERN = (
    r'(?s)(?:(?:"(?:[^"\\]++|\\.)*+"|(?!"))[^,]*+,)*+"(?:[^"\\]++|\\.)*+\\?'
)


def split_line(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted, unescaped fields. Return null if the line is malformed."""
    is_unquoted = ~column(line).contains('"')
    is_well_formed = fully_matches(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)
    return when(is_unquoted, split(line, ",", -1)).when(
        is_well_formed, transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    return (
        when(~field.startswith('"'), field)
        .when(~field.contains("\\"), unquoted)
        .otherwise(regexp_replace(unquoted, r'\\(["\\])', "$1"))
    )
