"""Compute the three word features: length, frequency and spelling distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from glossmill.functions.spelling import similarity_score
from glossmill.functions.text import char_count
from glossmill.operators.cleaning import clean_entries
from glossmill.operators.lexicon import with_word_frequency
from glossmill.schemas import FEATURE_COLUMNS
from glossmill.scratch import checkpoint


def with_spelling_features(entries: DataFrame) -> DataFrame:
    """Add ``number_char`` and ``similarity_score``, the two features that need no lexicon."""
    return entries.withColumns(
        {
            "number_char": char_count("word"),
            "similarity_score": similarity_score("word", "translation"),
        }
    )


def with_features(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add all three features, using a surrogate key to keep cell text out of the token shuffle."""
    with_spelling = with_spelling_features(entries)
    with_row_id = checkpoint(
        with_spelling.withColumn("_row", monotonically_increasing_id())
    )
    return with_word_frequency(with_row_id, lexicon, ["_row"]).select(
        *entries.columns, *FEATURE_COLUMNS
    )


def enrich_entries(
    entries: DataFrame, lexicon: DataFrame, position: str = "entry_id"
) -> DataFrame:
    """Clean raw entries and add all three features. ``position`` orders the rows within a file."""
    return with_features(clean_entries(entries, position), lexicon)
