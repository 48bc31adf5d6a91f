"""Jobs that update the word store or the lexicon used to compute its frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from glossmill.operators.cleaning import filter_valid_entries
from glossmill.operators.difficulty import label_difficulty, rescore_words
from glossmill.operators.joins import semi_join
from glossmill.operators.lexicon import (
    build_lexicon,
    merge_lexicons,
    with_word_frequency,
)
from glossmill.operators.rows import assign_sequential_ids
from glossmill.operators.word_store import compact_words, get_latest_files
from glossmill.plans.workspace import Workspace
from glossmill.schemas import FILE_KEY, WORD_STORE
from glossmill.scratch import checkpoint


def publish_words(
    workspace: Workspace,
    words: DataFrame,
    lists: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Replace all stored words of ``lists`` with ``words``, so reruns never create duplicates.

    Returns the full store, with ``origin`` marking each record as ``new`` or ``kept``.
    """
    first_id = workspace.words.next_free_id("word_id")
    words_without_ids = words.select(*WORD_STORE.names[1:], *extra_columns)
    records, next_id = assign_sequential_ids(words_without_ids, "word_id", first_id)
    store = workspace.words.replace(records, lists, next_id=next_id)
    return store.selectExpr(f"if(word_id >= {first_id}, 'new', 'kept') AS origin", "*")


def upsert_latest_files(
    workspace: Workspace, enriched: DataFrame, easy_cluster: str = "highest"
) -> DataFrame:
    """Publish each list's latest file in ``enriched``, labelled by the saved models.

    The new records keep their ``entry_id``. A file with no valid rows deletes its list's words.
    """
    latest_files = get_latest_files(enriched)
    entries = filter_valid_entries(semi_join(enriched, latest_files, FILE_KEY))
    words = label_difficulty(entries, workspace.models.read(), easy_cluster)
    return publish_words(workspace, words, latest_files, extra_columns=("entry_id",))


def compact_store(workspace: Workspace) -> DataFrame:
    """Deduplicate the word store. Returns the remaining records with their ``copy_count``."""
    deduplicated = checkpoint(compact_words(workspace.words.read()))
    workspace.words.write(deduplicated.drop("copy_count"))
    return deduplicated


def rescore_store(workspace: Workspace, easy_cluster: str = "highest") -> DataFrame:
    """Relabel the store with the saved models. Returns it with an ``old_difficulty`` column."""
    rescored = rescore_words(
        workspace.words.read(), workspace.models.read(), easy_cluster
    )
    workspace.words.write(rescored.drop("old_difficulty"))
    return rescored


def rebuild_lexicon(workspace: Workspace, documents: DataFrame) -> DataFrame:
    """Overwrite the lexicon with a corpus's token frequencies. Stored words are not updated."""
    return workspace.lexicon.write(build_lexicon(documents))


def refresh_frequencies(workspace: Workspace, documents: DataFrame) -> DataFrame:
    """Merge a corpus into the lexicon and recompute every stored word's frequency.

    Returns the store with an ``old_frequency`` column.
    """
    merged_lexicon = merge_lexicons(workspace.lexicon.read(), build_lexicon(documents))
    lexicon = workspace.lexicon.write(merged_lexicon)
    words = workspace.words.read()
    words_with_old_frequency = words.withColumnRenamed("frequency", "old_frequency")
    refreshed = checkpoint(
        with_word_frequency(words_with_old_frequency, lexicon, ["word_id"]).drop(
            "token_count"
        )
    )
    workspace.words.write(refreshed.select(*words.columns))
    return refreshed
