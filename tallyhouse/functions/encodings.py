"""Encoding detection for UTF-8, cp1251 and Latin-1.

Spark does not decode cp1251 unless a legacy setting is enabled. Both single-byte encodings are therefore decoded
as Latin-1, which maps every byte to a character, and cp1251 characters are remapped afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In order of preference. Latin-1 accepts any bytes.
ENCODINGS = ("utf-8", "cp1251", "latin-1")

_UNDEFINED_IN_CP1251 = b"\x98"
_CP1251_UPPER_HALF = bytes(range(0x80, 0x100)).replace(_UNDEFINED_IN_CP1251, b"")


def is_valid_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def is_valid_cp1251(content: Column) -> Column:
    """Check whether the bytes are valid cp1251."""
    return ~F.contains(content.cast("binary"), F.lit(_UNDEFINED_IN_CP1251))


def choose_encoding(is_utf8: Column, is_cp1251: Column) -> Column:
    """Return the name of the first valid encoding in ``ENCODINGS``."""
    return F.when(is_utf8, "utf-8").when(is_cp1251, "cp1251").otherwise("latin-1")


def cp1251_from_latin1(text: Column) -> Column:
    """Correct cp1251 text that was decoded as Latin-1."""
    return F.translate(
        text, _CP1251_UPPER_HALF.decode("latin-1"), _CP1251_UPPER_HALF.decode("cp1251")
    )
