"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the training texts is counted and stored without pruning, so the model grows with
the corpus. The model is sharded by hash. Small models are broadcast; for larger ones, lookup
requests are shuffled to the shards instead. Both strategies produce identical scores.

ASCII letters are lower-cased. A text's tokens are its words followed by an end token, so an empty
or null text has one token. Tokens are compared by 63-bit hashes. Counts and scores depend only on
the text, so null and duplicate ids need no special handling. A model trained on an empty corpus
scores every text as 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
)

from glossmill.llm import batches as B
from glossmill.llm import bloom, parcels
from glossmill.llm.frames import compute_num_buckets
from glossmill.scratch import checkpoint

MAX_BROADCAST_BYTES = 256 << 20
TEXT_BYTES_PER_SHARD = 16 << 20

_BLOCK_BYTES = 4 << 20
_FETCH_BYTES = 16 << 20
_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])
_LOOKUP_RESULT_DTYPE = np.dtype([("level", "u1"), ("word_count", "i8")])
_SHARD_FIELDS = ("cells", "words", "word_counts")
_SHARD_SCHEMA = "shard long, cells binary, words binary, word_counts binary, n_tokens long, n_words long"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ScoringParams:
    """Hyperparameters and corpus totals needed for scoring, in addition to the n-gram counts."""

    order: int
    prior_count: float
    n_tokens: int
    n_words: int


@dataclass(frozen=True)
class NgramModel:
    """Sharded model. Each shard holds a Bloom filter of n-gram counts and exact unigram counts."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    estimator: ScoringParams


def train_ngram_model(
    docs: DataFrame,
    order: int = 2,
    prior_count: float = 1000.0,
    bits_per_entry: int = 12,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> NgramModel:
    """Count all n-grams up to ``order`` in a single shuffle of pre-aggregated hashes.

    The model uses Dirichlet smoothing, recursing down to add-one unigrams:
    P(w | h) = (c(hw) + prior_count * P(w | shorter h)) / (c(h) + prior_count).
    Frequent contexts therefore rely less on the lower-order estimate.
    """
    n_shards = compute_num_buckets(docs, text_bytes_per_shard)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in B.iter_chunks(batches, _BLOCK_BYTES):
            stream, keys = _hash_ngrams(chunk["text"], order)
            valid_keys = [keys[n][stream.positions >= max(n, 1)] for n in range(order)]
            counts = np.rec.fromarrays(
                np.unique(np.concatenate(valid_keys), return_counts=True), _COUNT_DTYPE
            )
            yield parcels.serialize_records(
                counts, parcels.assign_buckets(counts["key"], n_shards)
            )

    def reduce_to_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _sum_by_key(
            parcels.iter_record_chunks(batches, _COUNT_DTYPE, text_bytes_per_shard)
        )
        shard = _build_shard(keys, counts, bits_per_entry)
        yield pa.RecordBatch.from_pylist([{"shard": key[0].as_py(), **shard}])

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, parcels.PAYLOAD_SCHEMA
    )
    shards = checkpoint(
        partial_counts.groupBy("bucket").applyInArrow(reduce_to_shard, _SHARD_SCHEMA)
    )
    shard_bytes = sum(octet_length(field) for field in _SHARD_FIELDS)
    totals = shards.agg(F.sum(shard_bytes), F.sum("n_tokens"), F.sum("n_words")).first()
    n_bytes, n_tokens, n_words = (total or 0 for total in totals)
    return NgramModel(
        shards, n_shards, n_bytes, ScoringParams(order, prior_count, n_tokens, n_words)
    )


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for every row.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is its log10
    probability under an exact add-one unigram model. ``n_known`` counts in-vocabulary tokens.
    """
    score_fn = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(docs.select("doc_id", "text"), model)


def _score_by_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    shard_rows = model.shards.coalesce(
        model.n_bytes // _FETCH_BYTES + 1
    ).toLocalIterator()
    shards = docs.sparkSession.sparkContext.broadcast(
        {row.shard: [row[field] for field in _SHARD_FIELDS] for row in shard_rows}
    )
    n_shards, params = model.n_shards, model.estimator

    def lookup_keys(keys: np.ndarray) -> np.ndarray:
        requests = _split_keys_by_shard(keys, n_shards)
        return np.concatenate(
            [
                _lookup_in_shard(shards.value.get(shard), shard_keys)
                for shard, shard_keys in requests
            ]
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in B.iter_chunks(batches):
            yield _score_batch(chunk["doc_id"], chunk["text"], params, lookup_keys)

    return docs.mapInArrow(score_partition, _SCORE_SCHEMA)


def _score_by_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts by sending one request of distinct keys from each block of texts to each shard.

    Each shard is sorted ahead of its requests and serves them as a stream, so no task buffers all
    requests for a hot key. If the input is larger than the training corpus, the requests are salted
    (the ``lane`` column) and each shard is replicated once per salt.
    """
    n_shards, params = model.n_shards, model.estimator
    n_replicas = -(-compute_num_buckets(docs, TEXT_BYTES_PER_SHARD) // n_shards)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in B.iter_chunks(batches, _BLOCK_BYTES):
            list_arrays = [
                pa.ListArray.from_arrays([0, len(chunk)], column)
                for column in chunk.columns
            ]
            yield pa.record_batch(list_arrays, ["ids", "texts"])

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                keys = np.sort(_hash_ngrams(texts.values, params.order)[1], axis=None)
                yield _build_lookup_requests(
                    block_id, keys[B.find_run_boundaries(keys)[:-1]], n_shards
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        sorted_payloads = responses.sort_by("shard")["answers"].combine_chunks()
        results = np.frombuffer(
            parcels.concat_binary(sorted_payloads), _LOOKUP_RESULT_DTYPE
        )
        ids = block["ids"][0].values
        texts = block["texts"][0].values
        return pa.table(_score_batch(ids, texts, params, lambda keys: results))

    blocks = checkpoint(
        docs.mapInArrow(to_blocks, "ids array<long>, texts array<string>").withColumn(
            "block", monotonically_increasing_id()
        )
    )
    requests = blocks.mapInArrow(
        generate_requests, "block long, shard long, keys binary"
    ).withColumn("lane", pmod(F.hash("block"), lit(n_replicas)))
    shards = model.shards.withColumn(
        "lane", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    responses = (
        shards.select("shard", "lane", *_SHARD_FIELDS)
        .unionByName(requests, allowMissingColumns=True)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", asc_nulls_first("block"))
        .mapInArrow(_serve_lookup_requests, "block long, shard long, answers binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def _build_lookup_requests(
    block_id: int, sorted_keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shard_ids = parcels.assign_buckets(sorted_keys, n_shards).astype(np.int64)
    boundaries = B.find_run_boundaries(shard_ids)
    keys = parcels.cut_records(sorted_keys, boundaries)
    columns = [np.full(len(keys), block_id), shard_ids[boundaries[:-1]], keys]
    return pa.record_batch(columns, ["block", "shard", "keys"])


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_cache = {}
    for batch in batches:
        for run in B.iter_run_slices(batch["shard"].to_numpy()):
            rows, shard_id = batch[run], batch["shard"][run.start].as_py()
            if rows["cells"][0].is_valid:
                shard_cache = {
                    shard_id: [rows[field][0].as_py() for field in _SHARD_FIELDS]
                }
            requests = rows.select(["block", "shard", "keys"]).drop_null()
            keys = np.frombuffer(parcels.concat_binary(requests["keys"]), np.uint64)
            ends = (
                np.cumsum(pc.binary_length(requests["keys"]).to_numpy())
                // keys.itemsize
            )
            results = parcels.cut_records(
                _lookup_in_shard(shard_cache.get(shard_id), keys), np.append(0, ends)
            )
            yield requests.drop_columns("keys").append_column("answers", results)


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[B.TokenStream, np.ndarray]:
    """Return the token stream and a matrix of n-gram hash keys.

    Row n holds the key of the (n + 1)-gram ending at each token. Only unigram keys are odd.
    """
    stream = B.TokenStream(text.lower() for text in B.to_utf8_bytes(texts))
    keys = [stream.tokens | 1]
    for _ in range(1, order):
        keys.append(B.hash_pairs(np.roll(keys[-1], 1), stream.tokens) << 1)
    return stream, np.stack(keys)


def _sum_by_key(chunks: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts and return the sorted keys with their totals."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for chunk in chunks:
        keys = np.append(keys, chunk["key"])
        counts = np.append(counts, chunk["count"])
        counts = counts[np.argsort(keys)]
        keys.sort()
        run_starts = B.find_run_boundaries(keys)[:-1]
        keys = keys[run_starts]
        counts = np.add.reduceat(counts, run_starts)
    return keys, counts


def _build_shard(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> dict:
    is_unigram = keys & 1 == 1
    return {
        "cells": bloom.build_filter(keys, counts, bits_per_entry).tobytes(),
        "words": keys[is_unigram].tobytes(),
        "word_counts": counts[is_unigram].tobytes(),
        "n_tokens": int(counts[is_unigram].sum()),
        "n_words": int(is_unigram.sum()),
    }


def _split_keys_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> list[tuple[int, np.ndarray]]:
    shard_ids = parcels.assign_buckets(sorted_keys, n_shards)
    return [
        (int(shard_ids[run.start]), sorted_keys[run])
        for run in B.iter_run_slices(shard_ids)
    ]


def _lookup_in_shard(shard: list[bytes] | None, keys: np.ndarray) -> np.ndarray:
    results = np.zeros(len(keys), _LOOKUP_RESULT_DTYPE)
    if shard:
        cells, words, word_counts = (
            np.frombuffer(buffer, np.uint64) for buffer in shard
        )
        results["level"] = bloom.lookup_levels(cells, keys)
        unigram_idx = np.flatnonzero(keys & 1)
        found, positions = B.search_sorted_keys(words, keys[unigram_idx])
        results["word_count"][unigram_idx[found]] = word_counts[positions]
    return results


def _score_batch(
    ids: pa.Array, texts: pa.Array, params: ScoringParams, lookup_fn: Callable
) -> pa.RecordBatch:
    stream, keys = _hash_ngrams(texts, params.order)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    results = lookup_fn(unique_keys)
    normalizer = params.n_tokens + params.n_words + 1
    prior = params.prior_count
    counts = bloom.LEVEL_COUNTS[results["level"][inverse[0]]]
    probability = np.minimum((counts + 1) / normalizer, 1)
    for n in range(1, params.order):
        context_counts = np.roll(counts, 1)
        # An n-gram is never more frequent than its prefix or suffix, so capping its count at theirs
        # removes many Bloom filter false positives.
        stored_counts = bloom.LEVEL_COUNTS[results["level"][inverse[n]]]
        counts = np.minimum(stored_counts, np.minimum(context_counts, counts))
        interpolated = (counts + prior * probability) / (context_counts + prior)
        probability = np.where(stream.positions >= n, interpolated, probability)
    word_counts = results["word_count"][inverse[0]]
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_tokens": stream.predicted,
            "n_known": stream.totals(word_counts > 0),
            "base_score": stream.totals(np.log10((word_counts + 1) / normalizer)),
            "score": stream.totals(np.log10(probability)),
        }
    )
