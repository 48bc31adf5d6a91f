"""Queries that read and update the word store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from glossmill.operators import rows
from glossmill.operators.word_store import drop_orphaned_words
from glossmill.plans import store
from glossmill.queries.presets import WORD_COLUMNS, create_workspace
from glossmill.sources.tables import empty_table, read_table


def find_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two lookups: hard word pairs in one English category and unlabelled German words.

    Columns that a lookup does not select are null.
    """
    words = read_table(spark, data_dir, "word_store")
    hard_filter = {"language": "en", "category": "grand_lexique", "difficulty": "HARD"}
    unlabelled_filter = {"language": "de", "difficulty": None}
    results = (
        rows.find_rows(words, hard_filter, include=["word_id", "word", "translation"]),
        rows.find_rows(words, unlabelled_filter, exclude=["scrap_url", "frequency"]),
    )
    combined = empty_table(spark, words.schema)
    for lookup_no, result in enumerate(results, 1):
        combined = rows.append_rows(
            combined, result.withColumn("lookup_no", lit(lookup_no))
        )
    return combined.select("lookup_no", *words.columns)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all enriched entries to the word store, merging schemas, and return the store."""
    workspace = create_workspace(spark, data_dir)
    workspace.words.write(workspace.input("word_store"))
    return workspace.words.append(workspace.input("enriched_entries")).selectExpr(
        "if(entry_id IS NULL, 'kept', 'new') AS origin",
        "coalesce(entry_id, word_id) AS source_id",
        *WORD_COLUMNS,
        "created_date",
    )


def upsert_list_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each list's words with those of its latest enriched file and return the store."""
    workspace = create_workspace(spark, data_dir)
    words = store.upsert_latest_files(workspace, workspace.input("enriched_entries"))
    return words.selectExpr(
        "origin", "coalesce(entry_id, word_id) AS source_id", *WORD_COLUMNS
    )


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete one English category and the words of lists no longer queued; return the store."""
    workspace = create_workspace(spark, data_dir)
    delete_filter = {"language": "en", "category": "grand_lexique"}
    words = rows.delete_rows(workspace.words.read(), delete_filter)
    return workspace.words.write(drop_orphaned_words(words, workspace.queue.read()))


def compact_word_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the word store, returning each word's latest record and original copy count."""
    return store.compact_store(create_workspace(spark, data_dir))


def rescore_word_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the word store with the saved models and return each word's old and new label."""
    return store.rescore_store(create_workspace(spark, data_dir)).selectExpr(
        "word_id",
        "language",
        "old_difficulty",
        "difficulty",
        "difficulty IS DISTINCT FROM old_difficulty AS is_changed",
    )


def refresh_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corpus into the lexicon and return each stored word's old and new frequency."""
    workspace = create_workspace(spark, data_dir)
    refreshed = store.refresh_frequencies(
        workspace, workspace.input("documents", spread=True)
    )
    return refreshed.select("word_id", "language", "word", "old_frequency", "frequency")
