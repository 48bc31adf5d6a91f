"""Word exports for downstream systems, with language-specific column names such as ``german``."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from glossmill.operators.languages import configured_languages
from glossmill.schemas import COLUMN_HEADERS, LONG, STRING, WORD_STORE, build_schema
from glossmill.sources import files
from glossmill.sources.tables import empty_table, restore_empty_language
from glossmill.sources.writes import get_latest_write_dir, new_write_dir

_MAX_CONCURRENT_TABLES = 8
_VIEW_VALUE_COLUMNS = ("translation", "word", "category", "difficulty")
_VIEW_SCHEMA = build_schema(
    word_id=LONG,
    **dict.fromkeys(
        ("language", "translation_column", "word_column", *_VIEW_VALUE_COLUMNS), STRING
    ),
)


def write_word_records(words_df: DataFrame, config: DataFrame, path: str) -> None:
    """Write the words of configured languages as JSON Lines with ``word_id`` and ``record``.

    Null fields are included, and numbers keep full precision.
    """
    key_exprs = {"translation": "trans_name_col", "word": "base_name_col"}
    key_exprs.update(
        {column: f"'{header}'" for column, header in COLUMN_HEADERS.items()}
    )
    # Field names vary by row, so the record is a map; variants let its values differ in type.
    map_entries = ", ".join(
        f"{key_expr}, CAST({column} AS variant)"
        for column, key_expr in key_exprs.items()
    )
    records_df = words_df.join(config, "language").selectExpr(
        "word_id", "language", f"map({map_entries}) AS record"
    )
    with new_write_dir(words_df.sparkSession, path) as write_dir:
        records_df.write.partitionBy("language").json(write_dir)


def read_word_records(spark: SparkSession, config: DataFrame, path: str) -> DataFrame:
    """Read exported records: the raw JSON as ``record``, and its values in the common schema."""
    reader = spark.read.schema("word_id bigint, record string, language string")
    raw_df = reader.json(get_latest_write_dir(spark, path), mode="FAILFAST")
    records_df = restore_empty_language(raw_df).join(config, "language")
    cast_exprs = [
        f"CAST(fields['{header}'] AS {WORD_STORE[column].dataType.simpleString()}) AS {column}"
        for column, header in COLUMN_HEADERS.items()
    ]
    return records_df.selectExpr(
        "*", "from_json(record, 'map<string,string>') AS fields"
    ).selectExpr(
        "word_id",
        "language",
        "record",
        "fields[trans_name_col] AS translation",
        "fields[base_name_col] AS word",
        *cast_exprs,
    )


def build_language_view(words_df: DataFrame, language_config: Row) -> DataFrame:
    """Return one language's words, using its configured word and translation column names."""
    return words_df.filter(col("language") == language_config.language).select(
        "word_id",
        col("translation").alias(language_config.trans_name_col),
        col("word").alias(language_config.base_name_col),
        "category",
        "difficulty",
    )


def write_language_views(words_df: DataFrame, config: DataFrame, path: str) -> None:
    """Write one Parquet table per configured language, running the writes concurrently.

    If ``words_df`` is partitioned by language on disk, as in a workspace, each write scans only
    its own partition.
    """

    def write_view(write_dir: str, language_config: Row) -> None:
        table_path = f"{write_dir}/language={quote(language_config.language, safe='')}"
        build_language_view(words_df, language_config).write.parquet(table_path)

    with new_write_dir(words_df.sparkSession, path) as write_dir:
        _run_concurrently(
            words_df.sparkSession,
            partial(write_view, write_dir),
            configured_languages(config),
        )


def read_language_views(spark: SparkSession, path: str) -> DataFrame:
    """Union all language views into the common schema, recording their original column names."""
    write_dir = get_latest_write_dir(spark, path)

    def read_view(dir_name: str) -> DataFrame:
        view_df = spark.read.parquet(f"{write_dir}/{dir_name}")
        view_metadata = (unquote(dir_name.partition("=")[2]), *view_df.columns[1:3])
        renamed_df = view_df.toDF("word_id", *_VIEW_VALUE_COLUMNS)
        return renamed_df.select(
            "word_id", *map(lit, view_metadata), *_VIEW_VALUE_COLUMNS
        )

    dir_names = [
        name
        for name in files.child_names(spark, write_dir)
        if name.startswith("language=")
    ]
    view_dfs = _run_concurrently(spark, read_view, dir_names)
    return reduce(DataFrame.union, view_dfs, empty_table(spark, _VIEW_SCHEMA))


def _run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
