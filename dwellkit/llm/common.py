"""Text columns and checked broadcasts shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.sources.staging import staged

#: What separates words: every ASCII character but lower-case letters and digits (texts are lower-cased first).
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A table is broadcast only if it has been counted and has at most this many (short) rows.
BROADCAST_ROWS = 200_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z alone; ``lower`` does just that where every character takes one byte."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The lower-cased words of a text as an array; empty for NULL."""
    return F.coalesce(
        F.array_remove(F.split(lower_ascii(text), WORD_BREAKS), ""), F.array().cast("array<string>")
    )


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether a count proves that ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if a count proves it small; else leave the join to Spark."""
    return F.broadcast(df) if is_small(df, max_rows) else df


__all__ = ["BROADCAST_ROWS", "WORD_BREAKS", "broadcast_if_small", "is_small", "lower_ascii", "staged", "words"]
