"""The CSV grammar shared by all readers.

Records end with LF or CRLF, and commas separate fields. A quote opens a quoted field only as the field's first
character; anywhere else it is a literal. A quoted field may contain commas, line breaks and escaped (doubled) quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers prevent recursion in the regex engine, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_AND_COMMA_PATTERN = f"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)

RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field. A field with text after its closing quote is returned unchanged."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
    ).otherwise(field)


def ends_inside_quotes(line: Column, starts_inside: bool = False) -> Column:
    """Check whether a line ends inside a quoted field, meaning the record continues on the next line."""
    normalized_line = concat(lit('"'), line) if starts_inside else line
    return when(
        line.contains('"'), normalized_line.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).otherwise(starts_inside)
