"""Message bytes to text and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column | str) -> Column:
    """Decode a binary message value as UTF-8.

    Each maximal ill-formed byte subsequence becomes one U+FFFD; everything else
    is kept as is. A null value stays null and empty bytes give ''.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes for a message value."""
    col = F.col(text) if isinstance(text, str) else text
    return F.encode(col, "UTF-8")
