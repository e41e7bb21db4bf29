"""Split CSV text with an unknown schema into records and fields.

Records end with LF or CRLF, and empty lines are skipped. A double quote opens a quoted field only at the
start of a field and if it is closed later; anywhere else it is a literal character. All regex quantifiers are
possessive, which keeps matching linear and avoids stack overflows on long records.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
# Field values treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_records(text: Column, sep: str) -> Column:
    """Split text into an array of records without line endings."""
    return F.regexp_extract_all(text, F.lit(_record_pattern(sep)), 0)


def split_record_batches(text: Column, sep: str, batch_size: int) -> Column:
    """Split text into an array of batches of ``batch_size`` records. The last batch may be smaller."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{_record_pattern(sep)}(?:\r?\n)*+){{1,{batch_size}}}+"), 0
    )


def first_record(text: Column, sep: str) -> Column:
    """Return the first record without parsing the rest."""
    return F.regexp_extract(text, _record_pattern(sep), 0)


def split_fields(record: Column, sep: str) -> Column:
    """Split a record into an array of unquoted fields, preserving whitespace."""
    sep_regex = _escape_separator(sep)
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(sep)),
        F.lit(f"((?:{_QUOTED_FIELD_PATTERN})?+[^{sep_regex}]*+){sep_regex}"),
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, sep_regex)
    )


def has_unclosed_quote(text: Column, sep: str) -> Column:
    """Check whether text starting at a record boundary ends inside a quoted field, assuming it is closed later."""
    sep_regex = _escape_separator(sep)
    return text.contains('"') & ~text.rlike(
        rf'\A(?:[^"]++|(?<![^{sep_regex}\n]){_QUOTED_FIELD_PATTERN}|(?<=[^{sep_regex}\n])")*+\z'
    )


def closes_quote(text: Column) -> Column:
    """Check whether text starting inside a quoted field contains the closing quote."""
    return text.contains('"') & F.concat(F.lit('"'), text).rlike(
        rf"\A{_QUOTED_FIELD_PATTERN}"
    )


def unless_missing(field: Column) -> Column:
    """Return the field value, or null if it is in ``NULL_MARKERS``."""
    return F.when(~field.isin(*NULL_MARKERS), field)


def _escape_separator(sep: str) -> str:
    if len(sep) != 1 or not sep.isascii() or sep in '"\r\n':
        raise ValueError(
            f"the separator must be one ASCII character, but no quote or line break: {sep!r}"
        )
    return re.escape(sep)


def _record_pattern(sep: str) -> str:
    return rf'(?:[^"\r\n]++|(?<![^{_escape_separator(sep)}\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )
