"""Incremental lexicon updates from a stream of documents."""

from pyspark.sql import DataFrame

from glossmill.operators.lexicon import TOKEN_KEY, count_tokens, with_frequency
from glossmill.plans.workspace import Workspace
from glossmill.schemas import DOCUMENTS, TOKEN_COUNTS
from glossmill.sources.tables import repartition_if_small
from glossmill.streaming.runner import FileStreamSource, catch_up


def update_lexicon(workspace: Workspace, source: FileStreamSource) -> DataFrame:
    """Update the ``token_counts`` table and return the lexicon derived from it.

    Each micro-batch upserts the running totals of only its own tokens, so writes are idempotent.
    Frequencies are not stored, because every document would change all of them.
    """
    table = workspace.table("token_counts", TOKEN_COUNTS, key=TOKEN_KEY)
    documents = repartition_if_small(
        source.read(workspace.spark, DOCUMENTS), source.path
    )
    totals = count_tokens(documents)
    catch_up(
        workspace,
        "lexicon",
        totals,
        lambda batch_df, _: table.replace(batch_df),
        "update",
    )
    return with_frequency(table.read())
