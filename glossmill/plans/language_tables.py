"""Jobs that sync the word store to the per-language tables read by the word-list page."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    nullif,
    struct,
    when,
)

from glossmill.operators.difficulty import LEVELS
from glossmill.operators.joins import anti_join, join_lookup
from glossmill.operators.rows import assign_sequential_ids
from glossmill.operators.word_store import get_latest_records
from glossmill.plans.workspace import Workspace
from glossmill.schemas import TEXT_COLUMNS, FEATURE_COLUMNS
from glossmill.scratch import materialize_table
from glossmill.sources.versioned import VersionedTable
from glossmill.sources.vocabulary_tables import (
    MAX_TEXT_LENGTH,
    VOCABULARY_TABLES,
    get_table_spec,
    read_vocabulary_table,
    to_common_schema,
)

_VALUE_COLUMNS = (*FEATURE_COLUMNS, "difficulty")


def current_table(workspace: Workspace, table_name: str) -> DataFrame:
    """Read a table's latest version in the common word schema, falling back to the input data."""
    table = _get_versioned_table(workspace, table_name)
    if table.version():
        return to_common_schema(table.read(), get_table_spec(table_name))
    return read_vocabulary_table(workspace.spark, workspace.data_dir, table_name)


def load_vocabulary_tables(workspace: Workspace) -> DataFrame:
    """Upsert the published words into the per-language tables, and return all rows of those tables.

    The latest record per word, translation and category updates the matching rows, which keep their
    ids (``action`` is ``updated``), or is ``inserted`` with the next available id. Other rows are
    marked ``kept``. Words with missing or overlong text go to the ``refused_words`` report, and
    languages that have no table go to ``languages_without_table``.
    """
    words = workspace.words.read()
    has_table = col("language").isin(
        [spec.language for spec in VOCABULARY_TABLES.values()]
    )
    lengths = [coalesce(length(name), lit(0)) for name in TEXT_COLUMNS]
    reason = when(least(*lengths) == 0, "missing_text").when(
        greatest(*lengths) > MAX_TEXT_LENGTH, "text_too_long"
    )
    validated = words.filter(has_table).withColumn("reason", reason)
    workspace.report("refused_words", validated.filter("reason IS NOT NULL"))
    workspace.report(
        "languages_without_table", words.filter(~has_table).groupBy("language").count()
    )

    level = nullif(array_position(lit(list(LEVELS)), col("difficulty")), lit(0))
    valid_words = validated.filter("reason IS NULL").withColumn(
        "difficulty", level.cast("int")
    )
    key_cols = ("language", *TEXT_COLUMNS)
    latest = materialize_table(
        get_latest_records(
            valid_words.select("word_id", *key_cols, *_VALUE_COLUMNS), key_cols
        )
    )
    return reduce(
        DataFrame.union,
        (_upsert_words(workspace, name, latest) for name in VOCABULARY_TABLES),
    )


def _get_versioned_table(workspace: Workspace, table_name: str) -> VersionedTable:
    return workspace.table(table_name, get_table_spec(table_name).schema)


def _upsert_words(workspace: Workspace, table_name: str, words: DataFrame) -> DataFrame:
    spec = get_table_spec(table_name)
    table = _get_versioned_table(workspace, table_name)
    existing = table.read().withColumnsRenamed(
        {table_col: common_col for common_col, table_col in spec.names.items()}
    )
    words = words.filter(col("language") == spec.language)

    updates = words.select(*TEXT_COLUMNS, struct(*_VALUE_COLUMNS).alias("new"))
    merged = join_lookup(existing, updates, TEXT_COLUMNS, "left").selectExpr(
        "id",
        *TEXT_COLUMNS,
        *(f"if(new IS NULL, {name}, new.{name}) AS {name}" for name in _VALUE_COLUMNS),
        "if(new IS NULL, 'kept', 'updated') AS action",
    )
    unmatched = anti_join(words, existing, TEXT_COLUMNS).orderBy("word_id")
    inserted = assign_sequential_ids(unmatched, "id", table.next_free_id("id")).rows
    result = materialize_table(
        merged.union(
            inserted.select("id", *TEXT_COLUMNS, *_VALUE_COLUMNS, lit("inserted"))
        )
    )
    table.write(result.withColumnsRenamed(spec.names).select(*spec.schema.names))
    return result.select(lit(spec.language).alias("language"), "*")
