"""Queries for cleaning raw entries, computing their features and building the lexicon."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.operators import cleaning, features, lexicon, translations
from glossmill.plans.store import rebuild_lexicon
from glossmill.queries.presets import create_workspace
from glossmill.sources.tables import read_table


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete pairs from the raw entries and deduplicate them within each file."""
    return cleaning.clean_entries(read_table(spark, data_dir, "raw_entries"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops and keeps in each file."""
    return cleaning.cleaning_report(read_table(spark, data_dir, "raw_entries"))


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the count and frequency of every corpus token, by language."""
    workspace = create_workspace(spark, data_dir)
    return rebuild_lexicon(workspace, workspace.input("documents", spread=True))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each raw entry's word or phrase in its own language."""
    entries = read_table(spark, data_dir, "raw_entries", spread=True)
    words = entries.select("entry_id", "language", "word")
    return lexicon.with_word_frequency(
        words, read_table(spark, data_dir, "lexicon"), ["entry_id"]
    )


def similarity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw entry's word length and spelling distance from its translation."""
    entries = read_table(spark, data_dir, "raw_entries", spread=True)
    return features.with_spelling_features(
        entries.select("entry_id", "word", "translation")
    )


def closest_cognates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words per language that are closest in spelling to their translation."""
    return translations.closest_cognates(read_table(spark, data_dir, "raw_entries"), 20)


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-vocabulary tokens in clean entries, and how many entries each affects."""
    entries = cleaning.clean_entries(read_table(spark, data_dir, "raw_entries"))
    return lexicon.find_missing_tokens(entries, read_table(spark, data_dir, "lexicon"))


def translation_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that have multiple distinct translations across the lists."""
    return translations.find_translation_variants(
        read_table(spark, data_dir, "raw_entries")
    )
