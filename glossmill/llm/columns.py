"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)
