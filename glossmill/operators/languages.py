"""Helpers for the language configuration, which lists the languages and their column names."""

from pyspark.sql import DataFrame, Row

from glossmill.operators.rows import find_rows

MAX_LANGUAGES = 10_000


def join_language_config(df: DataFrame, config: DataFrame) -> DataFrame:
    """Add ``base_name_col`` and ``trans_name_col``; both are null for an unknown language."""
    config_cols = ("base_name_col", "trans_name_col")
    joined = df.join(config.select("language", *config_cols), "language", "left")
    return joined.select(*df.columns, *config_cols)


def filter_language_config(config: DataFrame, language: str) -> DataFrame:
    """Filter the configuration to ``language``, raising ``ValueError`` if it is not configured."""
    language_config = find_rows(config, {"language": language})
    if language_config.isEmpty():
        raise ValueError(f"The language {language!r} is not configured")
    return language_config


def configured_languages(config: DataFrame) -> list[Row]:
    """Collect the configuration to the driver. It has one row per language, so it is small."""
    config_rows = config.limit(MAX_LANGUAGES + 1).collect()
    if len(config_rows) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages are configured")
    return config_rows
