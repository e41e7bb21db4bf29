"""Keyword matching and parsing of words, delimited lists and numbers in string columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    ColumnOrName,
    column,
    null_to_false,
    evaluate_once,
)

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


@dataclass(frozen=True)
class Phrase:
    """A pattern that matches text containing all ``parts`` in order and none of the ``unless`` substrings."""

    parts: tuple[str, ...]
    unless: tuple[str, ...] = ()

    def found_in(self, lower_text: Column) -> Column:
        """Check whether lowercased text matches the phrase."""
        conditions, remaining = [], lower_text
        for part in map(str.lower, self.parts):
            conditions.append(remaining.contains(part))
            remaining = F.substr(remaining, F.instr(remaining, part) + len(part))
        conditions += [~lower_text.contains(word.lower()) for word in self.unless]
        return reduce(and_, conditions)


KeywordRule = Sequence[str | Phrase]


def matches_keywords(col: ColumnOrName, rule: KeywordRule) -> Column:
    """Check whether the text contains any of the rule's substrings or phrases, ignoring case.

    Returns false for null text.
    """
    return evaluate_once(
        F.lower(column(col)), lambda lower_text: contains_any(lower_text, rule)
    )


def contains_any(lower_text: Column, rule: KeywordRule) -> Column:
    """Like :func:`matches_keywords`, but for text that is already lowercased.

    References ``lower_text`` once per keyword. This is the faster of the two in projections and aggregations,
    where Spark applies subexpression elimination, and the slower in filters, where it does not.
    """
    phrases = [Phrase((term,)) if isinstance(term, str) else term for term in rule]
    return null_to_false(
        reduce(or_, (phrase.found_in(lower_text) for phrase in phrases), F.lit(False))
    )


def words(col: ColumnOrName) -> Column:
    """Split text into words on Unicode whitespace."""
    return F.regexp_extract_all(column(col), F.lit(r"(?U)\S++"), 0)


def count_items(col: ColumnOrName, sep: str = "\t") -> Column:
    """Count the items in a delimited string as the number of separators plus one, so empty items are included."""
    text = column(col)
    separator_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(sep), F.lit(""))
    )
    return (separator_bytes / len(sep.encode())).cast("int") + 1


def parse_decimal(col: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double; otherwise return null.

    A plain cast would also accept surrounding whitespace, ``nan``, ``inf``, ``1d`` and ``0x1p3``.
    """
    text = column(col)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
