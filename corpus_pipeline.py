"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve the input schema. See the ``glossmill.llm`` modules for how nulls, empty texts and
duplicate rows are handled; an empty input produces an empty output.

Usage: ``spark-submit corpus_pipeline.py <data dir> <output dir>``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from glossmill.llm import mixing, packing, quality, recipe, simhash, substrings
from glossmill.scratch import materialize_table
from glossmill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or dissimilar to those labelled as good."""
    return quality.filter_by_quality(docs, recipe.fit_quality_log_ratios(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID."""
    return substrings.remove_repeats(docs, recipe.REPEAT_WINDOW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row per draw under the original ID."""
    return mixing.apply_mix(docs, recipe.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return segments with their IDs and positions, for ``packing.build_sequences`` to assemble."""
    return packing.assign_segments(
        recipe.checksummed_pieces(docs), recipe.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared scratch directory."""
    docs = recipe.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and write the padded sequences as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args(argv)
    segments = run(build_session(), args.data)
    packing.build_sequences(
        segments, recipe.SEQUENCE_TOKENS, args.pad_id
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
