"""Cross-document substring deduplication using difference-cover anchors.

A difference cover modulo v is a set of residues such that any two positions can be shifted into it
by a common offset of fewer than v words. Two copies of a window of w words therefore share an
anchor of w - v + 1 words that starts at a cover position in both. The job has three steps:

1. Shuffle only the anchors, about a fifth of all positions, and keep those that documents share.
2. Extend each shared anchor, left and right, to the windows that contain it. Keep the windows
   that also occur in a document with a smaller id.
3. Remove the words in those windows from the texts.

No step compares documents pairwise, so a passage found in a third of the corpus costs the same as
any other text. Windows are matched against the original input and compared by 64-bit hash. Repeats
within a document, or between rows with the same id, are kept. Rows with a null id are excluded
from matching and returned unchanged.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, struct, when

from glossmill.llm import batches as B
from glossmill.llm import parcels
from glossmill.llm.columns import text_or_empty
from glossmill.llm.frames import compute_num_buckets

# Perfect difference sets of the small projective planes, keyed by period. These covers are minimal.
_PERFECT_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# A word n-gram's hash and start position. The text checksum distinguishes rows with the same id.
_OCCURRENCE_DTYPE = np.dtype(
    [("hash", "u8"), ("doc_id", "i8"), ("checksum", "i4"), ("start", "i4")]
)
_ROW_KEY = ["doc_id", "checksum"]


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose differences give every residue modulo ``period``."""
    stride = isqrt(period)
    fallback_cover = sorted(
        {*range(stride), *(i % period for i in range(0, period + stride, stride))}
    )
    return _PERFECT_COVERS.get(period, tuple(fallback_cover))


def find_repeats(
    docs: DataFrame,
    window: int = 50,
    period: int = 31,
    bytes_per_bucket: int = 16 << 20,
) -> DataFrame:
    """Return row (a struct of all input columns), n_words, spans and kept_text for every row.

    ``spans`` lists the removed ranges as zero-based, half-open (start, end) word offsets, and
    ``kept_text`` is the text without them, its formatting otherwise unchanged. ``period`` and
    ``bytes_per_bucket`` (of text) only affect performance: a longer period gives fewer anchors, but
    they are shorter and so shared by more documents.
    """
    if not 1 <= period <= window:
        raise ValueError("period must lie between 1 and window")
    anchor_width = window - period + 1
    cover = difference_cover(period)
    buckets = compute_num_buckets(docs, bytes_per_bucket)
    find_duplicates = partial(
        _find_duplicate_windows, buckets=buckets, portion_bytes=2 * bytes_per_bucket
    )
    checksum = F.hash(text_or_empty()).alias("checksum")
    rows = docs.select("doc_id", checksum, struct("*").alias("row"))

    def select_anchor_starts(
        chunk: pa.RecordBatch, word_counts: np.ndarray
    ) -> np.ndarray:
        return np.isin(np.arange(period), cover)[
            B.concat_ranges(0, word_counts) % period
        ]

    def select_window_starts(
        chunk: pa.RecordBatch, word_counts: np.ndarray
    ) -> np.ndarray:
        anchor_starts = chunk["starts"].flatten().to_numpy()
        row_offsets = np.repeat(
            np.cumsum(word_counts) - word_counts, chunk["starts"].value_lengths()
        )
        earliest_starts = row_offsets + np.maximum(anchor_starts - period + 1, 0)
        return _interval_mask(
            earliest_starts, row_offsets + anchor_starts + 1, word_counts.sum()
        )

    texts_df = rows.select(*_ROW_KEY, struct("row.text").alias("row"))
    shared_anchors = find_duplicates(
        texts_df, anchor_width, select_anchor_starts, with_first=True
    )
    # Both joins are left joins on the full rows, so that Spark shuffles the texts only once.
    with_anchors_df = rows.join(shared_anchors, _ROW_KEY, "left")
    duplicate_windows = find_duplicates(
        with_anchors_df, window, select_window_starts, with_first=False
    )

    @arrow_udf(
        "n_words long, spans array<struct<start long, end long>>, kept_text string"
    )
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return _remove_windows(texts, starts, window)

    result_col = remove_windows_udf("row.text", "starts").alias("outcome")
    return (
        rows.join(duplicate_windows, _ROW_KEY, "left")
        .select("row", result_col)
        .select("row", "outcome.*")
    )


def remove_repeats(docs: DataFrame, window: int = 50, period: int = 31) -> DataFrame:
    """Return all rows with the repeated passages removed from ``text``. Null text stays null.

    If an ``n_chars`` column exists, it is recomputed for the modified rows.
    """
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = when(F.size("spans") > 0, length("kept_text")).otherwise(
            col("row.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        find_repeats(docs, window, period)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _find_duplicate_windows(
    rows: DataFrame,
    width: int,
    select_starts: Callable,
    with_first: bool,
    buckets: int,
    portion_bytes: int,
) -> DataFrame:
    """Return each row's ``starts`` of selected ``width``-word windows shared with other documents.

    ``select_starts`` returns a mask of candidate start positions over a chunk's words. Unless
    ``with_first`` is set, the document with the smallest id is excluded. Duplicates within a chunk
    are resolved map-side, and only the first document's occurrences are shuffled to the hash's
    bucket, where they are resolved incrementally. No task therefore holds all copies of a passage.
    The input is sorted so that a retried task resolves the same occurrences.
    """

    def resolve_duplicates(
        occurrences: np.ndarray,
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return duplicates keyed by a negative document bucket, and the first occurrences."""
        occurrences = occurrences[np.argsort(occurrences["hash"])]
        is_later, is_shared = _flag_cross_document_matches(occurrences)
        duplicates = occurrences[is_shared if with_first else is_later]
        duplicates["hash"] = 0
        doc_buckets = ~parcels.assign_buckets(
            B.mix64(duplicates["doc_id"].astype("u8")), buckets
        )
        return _serialize_occurrences(duplicates, doc_buckets), occurrences[~is_later]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in B.iter_chunks(map(_filter_eligible_rows, batches)):
            duplicates, first_occurrences = resolve_duplicates(
                _extract_occurrences(chunk, width, select_starts)
            )
            yield duplicates
            yield _serialize_occurrences(
                first_occurrences,
                parcels.assign_buckets(first_occurrences["hash"], buckets),
            )

    def reduce_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() < 0:
            yield from batches
            return
        first_occurrences = np.empty(0, _OCCURRENCE_DTYPE)
        for records in parcels.iter_record_chunks(
            batches, _OCCURRENCE_DTYPE, portion_bytes
        ):
            duplicates, first_occurrences = resolve_duplicates(
                np.concatenate([first_occurrences, records])
            )
            yield duplicates

    return (
        rows.sortWithinPartitions(*_ROW_KEY)
        .mapInArrow(map_partition, parcels.PAYLOAD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, parcels.PAYLOAD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            _group_starts_by_row, "doc_id long, checksum int, starts array<int>"
        )
    )


def _filter_eligible_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the ``row`` struct with its text, and drop rows with a null id, text or anchors."""
    return (
        batch.drop_columns("row")
        .append_column("text", batch["row"].field("text"))
        .drop_null()
    )


def _extract_occurrences(
    chunk: pa.RecordBatch, width: int, select_starts
) -> np.ndarray:
    word_hashes, word_counts = B.hash_words(B.to_utf8_bytes(chunk["text"]))
    starts = np.flatnonzero(select_starts(chunk, word_counts))
    row_ends = np.cumsum(word_counts)
    row_indices = np.searchsorted(row_ends, starts, side="right")
    in_bounds = starts + width <= row_ends[row_indices]
    starts = starts[in_bounds]
    row_indices = row_indices[in_bounds]
    occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
    occurrences["hash"] = B.hash_windows(word_hashes, width)[starts]
    occurrences["start"] = starts - (row_ends - word_counts)[row_indices]
    for name in _ROW_KEY:
        occurrences[name] = chunk[name].to_numpy()[row_indices]
    return occurrences


def _flag_cross_document_matches(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of hash-sorted occurrences found in an earlier document, and in any other."""
    _, group_starts, counts = np.unique(
        occurrences["hash"], return_index=True, return_counts=True
    )
    min_doc_ids = np.repeat(
        np.minimum.reduceat(occurrences["doc_id"], group_starts), counts
    )
    max_doc_ids = np.repeat(
        np.maximum.reduceat(occurrences["doc_id"], group_starts), counts
    )
    return occurrences["doc_id"] > min_doc_ids, max_doc_ids > min_doc_ids


def _serialize_occurrences(
    occurrences: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((occurrences["start"], occurrences["doc_id"], buckets))
    return parcels.serialize_records(occurrences[order], buckets[order])


def _group_starts_by_row(group: pa.Table) -> pa.Table:
    occurrences = np.concatenate(
        [
            parcels.deserialize_records(rows, _OCCURRENCE_DTYPE)
            for rows in group.to_batches()
        ]
    )
    table = pa.table(
        {name: np.ascontiguousarray(occurrences[name]) for name in (*_ROW_KEY, "start")}
    )
    starts = table.group_by(_ROW_KEY, use_threads=False).aggregate(
        [("start", "distinct")]
    )
    return starts.rename_columns([*_ROW_KEY, "starts"])


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_windows(texts: pa.Array, starts: pa.Array, window: int) -> pa.Array:
    results = []
    for text, row_starts in zip(texts.cast(pa.large_binary()), starts):
        text, spans = text.as_py(), []
        word_starts, word_ends = B.find_word_boundaries(text or b"")
        if row_starts.is_valid:
            window_starts = row_starts.values.to_numpy()
            is_removed = _interval_mask(
                window_starts, window_starts + window, len(word_starts)
            )
            spans = list(
                zip(*(bounds.tolist() for bounds in B.find_true_runs(is_removed)))
            )
            # Retained spans keep their trailing whitespace, unless the end of the text was removed.
            offsets = [0, *word_starts[1:].tolist(), len(text)]
            text = b"".join(
                text[offsets[start] : offsets[end]]
                for start, end in zip(*B.find_true_runs(~is_removed))
            )
            text = text.rstrip() if is_removed[-1] else text
        results.append((len(word_ends), spans, text))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {"n_words": pa.int64(), "spans": pa.list_(span_type), "kept_text": pa.string()}
    )
    return pa.array(results, result_type)
