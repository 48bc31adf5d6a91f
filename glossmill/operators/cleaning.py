"""Drop incomplete and duplicate entries. Text is always compared exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_overlap, coalesce, count, expr, lit

from glossmill.functions.csv_text import NA_VALUES
from glossmill.schemas import TEXT_COLUMNS, FILE_KEY

_IS_COMPLETE = "translation != '' AND word != '' AND category != ''"


def drop_incomplete(entries: DataFrame) -> DataFrame:
    """Drop entries with a null or empty text field.

    Whitespace-only values are kept, as is the string ``null`` (German for zero).
    """
    return entries.filter(_IS_COMPLETE)


def drop_na_values(entries: DataFrame, na_values: Sequence[str]) -> DataFrame:
    """Drop entries where a text field exactly matches one of ``na_values``, such as ``N/A``."""
    return entries.filter(~_has_any_value(na_values)) if na_values else entries


def dedup_entries(entries: DataFrame, position: str = "entry_id") -> DataFrame:
    """Deduplicate entries that differ only in ``position``, keeping the first.

    The text columns are part of the shuffle key, so a very long list does not cause partition skew.
    """
    key_columns = [name for name in entries.columns if name != position]
    return (
        entries.groupBy(*key_columns)
        .agg(F.min(position).alias(position))
        .select(*entries.columns)
    )


def clean_entries(entries: DataFrame, position: str = "entry_id") -> DataFrame:
    """Drop incomplete entries and deduplicate within each file, keeping cross-file duplicates."""
    return dedup_entries(drop_incomplete(entries), position)


def filter_valid_entries(enriched: DataFrame) -> DataFrame:
    """Return the enriched entries that are valid model input: cleaned and free of nulls."""
    return clean_entries(enriched.dropna())


def cleaning_report(
    entries: DataFrame, na_values: Sequence[str] = NA_VALUES
) -> DataFrame:
    """Count the rows that cleaning drops and keeps in each file.

    ``at_risk_rows`` are kept rows that would be lost if a CSV reader parsed ``na_values`` as null.
    """
    entry_counts = entries.groupBy(*FILE_KEY, *TEXT_COLUMNS).agg(
        count("*").alias("copies")
    )
    flagged = entry_counts.withColumns(
        {
            "is_kept": expr(f"({_IS_COMPLETE}) IS TRUE"),
            "at_risk": _has_any_value(na_values),
        }
    )
    return flagged.groupBy(*FILE_KEY).agg(
        expr("sum(copies) AS total_rows"),
        expr("sum(if(is_kept, 0, copies)) AS incomplete_rows"),
        expr("sum(if(is_kept, copies - 1, 0)) AS repeated_rows"),
        expr("count_if(is_kept) AS kept_rows"),
        expr("count_if(is_kept AND at_risk) AS at_risk_rows"),
    )


def _has_any_value(values: Sequence[str]) -> Column:
    overlap = arrays_overlap(
        array(*TEXT_COLUMNS), lit(list(values)).cast("array<string>")
    )
    return coalesce(overlap, lit(False))
