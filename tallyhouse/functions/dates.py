"""Strict parsing of dates and times, independent of the session's time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column

# Date formats in order of preference: ISO, then month first, then day first.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy",
    "MM.dd.yyyy",
    "dd.MM.yyyy",
)

# ISO timestamp fields, each paired with its trailing separator.
_ISO_FIELDS = (
    ("yyyy", "-"),
    ("MM", "-"),
    ("dd", " "),
    ("HH", ":"),
    ("mm", ":"),
    ("ss", ""),
)


def date_format_to_regex(fmt: str) -> str:
    """Convert a fixed-width date format such as ``dd.MM.yyyy`` to a regular expression."""
    if not all(field in fmt for field in ("yyyy", "MM", "dd")):
        raise ValueError(f"the layout {fmt!r} must hold yyyy, MM and dd")
    return re.sub("MM|dd|HH|mm|ss", "[0-9]{2}", re.escape(fmt)).replace(
        "yyyy", "(?!0000)[0-9]{4}"
    )


def parse_timestamp(col: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the entire string with the first format that yields a valid timestamp, or return null.

    Formats are fixed-width and consist of ``yyyy``, ``MM``, ``dd``, optionally ``HH``, ``mm``, ``ss``, and
    literal characters. A regex pre-check avoids the cost of an exception for each non-matching format.
    """
    text = column(col)
    candidates = [
        F.when(
            text.rlike(rf"\A{date_format_to_regex(fmt)}\z"),
            _to_iso_string(text, fmt).try_cast("timestamp_ntz"),
        )
        for fmt in formats
    ]
    return F.coalesce(*candidates)


def _to_iso_string(text: Column, fmt: str) -> Column:
    parts = []
    for field, separator in _ISO_FIELDS:
        digits = (
            F.substring(text, fmt.index(field) + 1, len(field))
            if field in fmt
            else F.lit("00")
        )
        parts += [digits, F.lit(separator)]
    return F.concat(*parts)


def epoch_seconds(col: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), column(col)
    )
