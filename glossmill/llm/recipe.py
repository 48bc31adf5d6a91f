"""Corpus table readers and settings shared by the predefined queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from glossmill.llm import mixing, packing, quality
from glossmill.llm.tokens import tokenizer_path
from glossmill.sources.tables import repartition_if_small, get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_WINDOW = 50
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_if_small(docs, get_table_path(data_dir, "documents"))


def fit_quality_log_ratios(docs: DataFrame, data_dir: str) -> list[int]:
    """Fit log ratios of the documents labelled as high quality against all of ``docs``."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_log_ratios(docs, labels.filter("quality = 1"))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a source mix with a budget equal to the total word count of ``docs``."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, budget_share=1.0, max_epochs=MAX_EPOCHS)


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into token id segments, each with a CRC-32 for data loaders to verify."""
    segments = packing.cut_documents(
        docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )
