"""Approximate aggregations for tables that are too large to aggregate exactly every day."""

from pyspark.sql import DataFrame, SparkSession

from glossmill.operators import estimates
from glossmill.sources.tables import read_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words and pairs per language and month, and the cumulative word count."""
    return estimates.approx_vocabulary_size(read_table(spark, data_dir, "raw_entries"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the three features per language and difficulty level."""
    return estimates.approx_feature_quantiles(read_table(spark, data_dir, "word_store"))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tokens account for at least 0.1% of their language's corpus."""
    return estimates.approx_frequent_tokens(
        read_table(spark, data_dir, "documents", spread=True)
    )
