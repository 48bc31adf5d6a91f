"""Pack documents into training sequences with little padding, as a cutting-stock problem.

``cut_documents`` tokenizes documents and splits only those longer than a sequence.
``assign_segments`` plans patterns on the histogram of segment lengths and assigns segments to their
slots by rank. ``build_sequences`` concatenates the token ids, which are stored in a binary column
as little-endian unsigned 32-bit integers.

Every row is packed regardless of its id. An empty or null text yields only the end token.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from glossmill.functions.arrays import constant_array
from glossmill.llm.batches import iter_chunks
from glossmill.llm.cutting_stock import Pattern, plan_patterns
from glossmill.llm.frames import broadcast_if_small, with_running_total
from glossmill.llm.tokens import (
    CHUNK_BYTES,
    ID_BYTES,
    Encoder,
    broadcast_vocabulary,
    pack_ids,
)
from glossmill.scratch import checkpoint, materialize_table

# Patterns are planned on lengths rounded up to this many significant bits. This keeps the linear
# program at a few hundred rows and wastes less than 1/64 of a segment's length.
LENGTH_BITS = 7

_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def cut_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it every ``capacity`` tokens.

    Returns one row per segment: doc_id, start (token offset within the document), length,
    doc_tokens and token_ids.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabulary.value)
        end_token = pack_ids([end_id])
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            segments = []
            for row_idx, text_ids in enumerate(encoder.encode(chunk["text"])):
                token_ids = text_ids.as_py() + end_token
                n_tokens = len(token_ids) // ID_BYTES
                for start in range(0, n_tokens, capacity):
                    segment = token_ids[
                        start * ID_BYTES : (start + capacity) * ID_BYTES
                    ]
                    segments.append(
                        (row_idx, start, len(segment) // ID_BYTES, n_tokens, segment)
                    )
            row_indices, *columns = map(pa.array, zip(*segments))
            names = ["doc_id", "start", "length", "doc_tokens", "token_ids"]
            yield pa.record_batch([chunk["doc_id"].take(row_indices), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(tokenize_and_split, _SEGMENT_SCHEMA)


def assign_segments(segments: DataFrame, capacity: int) -> DataFrame:
    """Assign each segment a ``sequence_id`` (dense from 0) and an ``offset`` (contiguous from 0).

    ``segments`` requires doc_id, start and length; other columns are passed through but kept out of
    the sort. Segments of equal rounded length are ranked by content hash, which spreads duplicate
    and adjacent documents evenly and makes the result deterministic.
    """
    segments = segments.drop("sequence_id", "offset")
    materialized = materialize_table(
        segments.select(
            monotonically_increasing_id().alias("piece_id"),
            xxhash64("*").alias("content"),
            struct("*").alias("piece"),
        )
    )
    width_by_length = constant_array(
        rounded_length(n, capacity) for n in range(capacity + 1)
    )
    sizes = materialized.select(
        "piece_id",
        "content",
        "piece.length",
        width_by_length[col("piece.length")].alias("width"),
    )
    plan = plan_patterns(dict(sizes.groupBy("width").count().collect()), capacity)
    ranked = with_running_total(sizes, ["width", "content"], lit(1), "rank")
    # Safe to broadcast: there are at most a few patterns per rounded length, at any input size.
    slots = broadcast(_build_slots(segments.sparkSession, plan))
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    assignments = checkpoint(
        ranked.join(slots, "width")
        .filter("rank BETWEEN first_rank AND last_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) % sequences")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("piece_id", "sequence_id", "offset")
    )
    assigned = materialized.join(broadcast_if_small(assignments), "piece_id")
    return assigned.select("piece.*", "sequence_id", "offset")


def build_sequences(
    assigned_segments: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate segments into sequences: sequence_id, doc_ids, offsets, n_tokens and token_ids.

    Token ids are padded to ``capacity`` unless the token count is a power of two, since those
    sequences can be batched with others of the same length without padding.
    """
    segments = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        assigned_segments.groupBy("sequence_id")
        .agg(segments.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            n_tokens,
            rpad(token_ids, padded_length * ID_BYTES, lit(pack_ids([pad_id]))).alias(
                "token_ids"
            ),
        )
    )


def rounded_length(length: int, capacity: int) -> int:
    """Round ``length`` up to ``LENGTH_BITS`` significant bits, capped at ``capacity``."""
    granularity = 1 << max(length.bit_length() - LENGTH_BITS, 0)
    return min(-(-length // granularity) * granularity, capacity)


def _build_slots(spark: SparkSession, plan: Mapping[Pattern, int]) -> DataFrame:
    """Return the range of segment ranks that fills the slots of each (pattern, width) pair."""
    groups, first_sequence = [], 0
    for pattern, n_sequences in plan.items():
        for width, n_slots in Counter(pattern).items():
            groups.append((width, first_sequence, n_sequences, n_slots * n_sequences))
        first_sequence += n_sequences
    names = ("width", "first_sequence", "sequences", "first_rank", "last_rank")
    slots, rank_offset = [], 0
    for *group, n_slots in sorted(groups):
        slots.append(dict(zip(names, (*group, rank_offset + 1, rank_offset + n_slots))))
        rank_offset += n_slots
    schema = pa.schema([(name, pa.int64()) for name in names])
    return spark.createDataFrame(pa.Table.from_pylist(slots, schema))
