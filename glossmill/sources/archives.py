"""Readers for archived CSV files, stored as one row per write with the content in ``body``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnull, lit, posexplode, when

from glossmill.functions.csv_text import NA_VALUES, csv_header, csv_records
from glossmill.functions.text import parse_finite_double, parse_int
from glossmill.operators.joins import semi_join
from glossmill.operators.languages import join_language_config
from glossmill.operators.work_queue import UNKNOWN_LANGUAGE
from glossmill.schemas import TEXT_COLUMNS, FEATURE_COLUMNS, COLUMN_HEADERS
from glossmill.sources.zones import RAW_DATA

RAW_PREFIX = f"{RAW_DATA}/"
TRAINING_PREFIX = "training/"


class ArchiveReadResult(NamedTuple):
    """Records from valid files, and each file's latest version with any rejection ``reason``."""

    rows: DataFrame
    files: DataFrame

    @property
    def refused(self) -> DataFrame:
        """The files rejected for an unknown language, an empty body or a header mismatch."""
        return self.files.filter("reason IS NOT NULL")


def read_raw_files(
    stage_files: DataFrame, config: DataFrame, missing_words: Sequence[str] = NA_VALUES
) -> ArchiveReadResult:
    """Read the archived lists. Empty fields and values in ``missing_words`` become null."""
    return _read(stage_files, config, RAW_PREFIX, TEXT_COLUMNS, missing_words)


def read_training_set(
    stage_files: DataFrame, config: DataFrame, missing_words: Sequence[str] = NA_VALUES
) -> ArchiveReadResult:
    """Read the training files; ``is_complete`` flags rows with no null or unparseable values."""
    columns = (*TEXT_COLUMNS, *FEATURE_COLUMNS)
    archive = _read(stage_files, config, TRAINING_PREFIX, columns, missing_words)
    typed_df = archive.rows.withColumns(
        {
            "number_char": parse_int("number_char"),
            "frequency": parse_finite_double("frequency"),
            "similarity_score": parse_finite_double("similarity_score"),
        }
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return archive._replace(
        rows=typed_df.selectExpr("*", f"{is_complete} AS is_complete")
    )


def _read(
    stage_files: DataFrame,
    config: DataFrame,
    prefix: str,
    columns: Sequence[str],
    missing_words: Sequence[str],
) -> ArchiveReadResult:
    versions_df = stage_files.filter(col("object_key").startswith(prefix))
    latest_ids_df = versions_df.groupBy("object_key").agg(
        F.max("file_id").alias("file_id")
    )
    latest_df = join_language_config(
        semi_join(versions_df, latest_ids_df, latest_ids_df.columns), config
    )

    fixed_headers = (lit(COLUMN_HEADERS[name]) for name in columns[2:])
    expected_header = array("trans_name_col", "base_name_col", *fixed_headers)
    rejection_reason = (
        when(isnull("base_name_col"), UNKNOWN_LANGUAGE)
        .when(expr("coalesce(body, '') = ''"), "empty_body")
        .when(csv_header("body") != expected_header, "wrong_header")
    )
    files_df = latest_df.withColumn("reason", rejection_reason)

    exploded_records = posexplode(csv_records("body", missing_words)).alias(
        "line", "fields"
    )
    records_df = (
        files_df.filter("reason IS NULL")
        .select("object_key", "language", exploded_records)
        .filter("line > 0")
        .selectExpr(
            "object_key",
            "line - 1 AS row_pos",
            "language",
            *(f"get(fields, {index}) AS {name}" for index, name in enumerate(columns)),
        )
    )
    return ArchiveReadResult(
        records_df, files_df.select("file_id", "object_key", "language", "reason")
    )
