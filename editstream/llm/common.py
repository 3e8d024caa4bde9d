"""Shared helpers: word splitting on bytes, document keys and written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editstream.session import work_dir

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return text.translate(WORD_BYTES).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between ASCII white space; none for null."""
    return text.lower().split() if text else []


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder.

    Later jobs read the table instead of recomputing it, so a lost executor
    costs a re-read only, and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not a text; null and empty texts differ."""
    return F.xxhash64(text, text.isNull())


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
