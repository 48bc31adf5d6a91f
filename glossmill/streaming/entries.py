"""Streaming jobs for raw and enriched entries, deduplicated however late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from glossmill.operators.cleaning import drop_incomplete
from glossmill.operators.difficulty import label_difficulty
from glossmill.operators.features import with_features
from glossmill.plans.workspace import Workspace
from glossmill.schemas import ENRICHED_ENTRIES, RAW_ENTRIES
from glossmill.sources.zones import PRE_PROCESSED
from glossmill.streaming.runner import FileStreamSource, catch_up, deduplicate_stream

UNSCORED = "UNSCORED"

_STREAMED_ENTRIES_SCHEMA = StructType(
    [field for field in ENRICHED_ENTRIES if field.name != "entry_id"]
)


def enrich_entries(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Append new complete pairs with features to the pre-processed zone and return all its rows."""
    zone = workspace.zone(f"{PRE_PROCESSED}/stream", _STREAMED_ENTRIES_SCHEMA)
    lexicon = workspace.lexicon.read()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        zone.write(with_features(batch_df, lexicon), batch_id)

    entries = drop_incomplete(source.read(workspace.spark, RAW_ENTRIES)).drop(
        "entry_id"
    )
    catch_up(workspace, "enrich", deduplicate_stream(entries), write_batch)
    return zone.read().drop("batch")


def score_entries(
    workspace: Workspace, source: FileStreamSource, easy_cluster: str = "highest"
) -> DataFrame:
    """Update ``difficulty_counts``: word counts and feature means by language, date and difficulty.

    Words in a language with no saved model are labelled ``UNSCORED``.
    """
    entries = source.read(workspace.spark, ENRICHED_ENTRIES)
    valid_entries = deduplicate_stream(
        drop_incomplete(entries.dropna()).drop("entry_id")
    )
    counts = (
        label_difficulty(valid_entries, workspace.models.read(), easy_cluster)
        .fillna({"difficulty": UNSCORED})
        .groupBy("language", "created_date", "difficulty")
        .agg(
            expr("count(*) AS word_count"),
            expr("avg(number_char) AS mean_number_char"),
            expr("avg(similarity_score) AS mean_similarity_score"),
        )
    )
    table = workspace.table("difficulty_counts", counts.schema)
    catch_up(
        workspace,
        "score",
        counts,
        lambda batch_df, _: table.write(batch_df),
        "complete",
    )
    return table.read()
