"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
)

from glossmill.llm import (
    neighbours,
    ngram_model,
    packing,
    quality,
    recipe,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from glossmill.llm.columns import words
from glossmill.llm.recipe import read_corpus_table, read_documents

NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken per document in a mix with source weights 1, 2, 3, 1, ..."""
    plan = recipe.build_mix_plan(read_documents(spark, data_dir))
    first_offset = get("mix_offsets", 0).alias("first_offset")
    return plan.select("doc_id", "size", "source_size", "target", "taken", first_offset)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one fifth of the labels held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, train_labels)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "ordinary_likelihood",
        "toxic_likelihood",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    model = ngram_model.train_ngram_model(docs.filter(~is_held_out))
    return ngram_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimator.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    tokenizer_file = tokens.tokenizer_path(recipe.TOKENIZER_FILE)
    counts = tokens.count_tokens(read_documents(spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > recipe.SEQUENCE_TOKENS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_documents(spark, data_dir)
    components = simhash.simhash_components(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return components.select("doc_id", hex_fingerprint, "component_id")


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    metrics_df = quality.evaluate_quality(
        docs, recipe.fit_quality_log_ratios(docs, data_dir)
    )
    return metrics_df.select(*metrics_df.drop("score").columns, "score")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar embeddings for each row whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    index = neighbours.build_index(vectors, NUM_NEIGHBOURS)
    return neighbours.find_nearest_neighbours(index, queries, NUM_NEIGHBOURS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    repeats_df = substrings.find_repeats(docs, recipe.REPEAT_WINDOW)
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats_df.select(
        "row.doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2(concat_ws(" ", words(col("kept_text"))), 256).alias("kept_sha256"),
    )


def packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    segments = recipe.checksummed_pieces(read_documents(spark, data_dir))
    return packing.assign_segments(segments.drop("token_ids"), recipe.SEQUENCE_TOKENS)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of the id as a string, which other tools can reproduce. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
