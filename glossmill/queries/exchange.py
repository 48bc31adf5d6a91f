"""Import and export queries for the formats shared with other systems."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.operators.rows import find_rows
from glossmill.plans import backfill, exchange, language_tables
from glossmill.queries.presets import RUN_DATE, create_workspace
from glossmill.schemas import RAW_ENTRIES
from glossmill.sources import zones


def read_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw files that have the expected header for their language."""
    return backfill.load_raw_files(create_workspace(spark, data_dir))


def write_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw entries through a CSV zone, writing the run date's partition twice."""
    workspace = create_workspace(spark, data_dir)
    entries = workspace.input("raw_entries")
    path = workspace.path(f"{zones.RAW_DATA}/days")
    zones.write_stage_csv(entries, path)
    zones.write_stage_csv(find_rows(entries, {"created_date": RUN_DATE}), path)
    return zones.read_stage_csv(spark, path, RAW_ENTRIES)


def read_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived training files as typed rows with a completeness flag."""
    return backfill.load_training_files(create_workspace(spark, data_dir))


def enrich_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the features of finished lists from their archived raw files."""
    return backfill.enrich_archived_files(create_workspace(spark, data_dir))


def write_url_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the queued URLs through one JSON manifest per language."""
    return exchange.export_manifests(create_workspace(spark, data_dir))


def read_url_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links from the saved manifests, skipping unreadable manifests."""
    links = exchange.load_manifests(create_workspace(spark, data_dir))
    return links.select("manifest_id", "link_pos", "language", "scrap_url")


def import_vocabulary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all legacy vocabulary tables into one table with the common schema."""
    return exchange.import_vocabulary_tables(create_workspace(spark, data_dir))


def write_word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export configured languages' words as JSON and return the records with parsed values."""
    return exchange.export_word_records(create_workspace(spark, data_dir))


def export_language_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the word store through per-language tables with language-specific column names."""
    return exchange.export_language_views(create_workspace(spark, data_dir))


def export_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the staged lists through one CSV file per list and zone."""
    return exchange.export_list_files(create_workspace(spark, data_dir))


def load_vocabulary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the published words into the per-language tables and return the merged rows."""
    return language_tables.load_vocabulary_tables(create_workspace(spark, data_dir))
