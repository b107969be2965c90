"""Strict validation of CSV records, catching errors that Spark's CSV reader would silently repair.

A field is either quoted, with inner quotes doubled, or does not begin with a quote and ends at
the next comma. Backslashes are literal characters and whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long records.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'


def record_error(record: Column, num_fields: int | Column) -> Column:
    """Return null for a valid record of exactly ``num_fields`` fields, otherwise ``wrong_width`` or ``bad_quoting``."""
    has_valid_quoting = record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    if isinstance(num_fields, int):
        is_valid = record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}+\z")
    else:
        is_valid = has_valid_quoting & (F.size(split_raw_fields(record)) == num_fields)
    return (
        F.when(is_valid, None)
        .when(has_valid_quoting, "wrong_width")
        .otherwise("bad_quoting")
    )


def split_raw_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )


def field_value(raw: Column) -> Column:
    """Unquote a raw field. Empty fields become null, whether quoted or not."""
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, which marks the start or end of a multiline record."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def opens_quoted_field(line: Column) -> Column:
    """Check whether the line, parsed as the start of a record, ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z')


def continues_quoted_field(line: Column) -> Column:
    """Check whether the entire line is valid content for a quoted field."""
    return line.rlike(rf"\A{_QUOTED_CONTENT}\z")


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line can close a quoted field and complete the record with any remaining fields."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD})*+\z')
