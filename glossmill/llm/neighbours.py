"""Approximate cosine nearest-neighbour search with multi-index hashing (Norouzi et al., 2012).

Each vector gets a learned 64-bit code, whose four 16-bit substrings each index a hash table. A
code within Hamming distance r of a query's is within r / 4 in at least one substring, so probing
those buckets finds every code within the radius. Candidates are reranked by exact cosine.

The hash tables are partitioned into cells by substring prefix. A query is shuffled only to the
cells it probes, and skewed cells are split into tiles rather than truncated.

Input DataFrames have the columns vec_id (long) and embedding. A row is ignored if its id is null,
or if its vector is null, zero, non-finite or not of the index's dimension (the most common one).
Duplicate ids are resolved by keeping the lexicographically smallest vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from glossmill.functions.arrays import constant_array
from glossmill.llm.batches import concat_ranges
from glossmill.llm.binary_codes import (
    CODE_BITS,
    BinaryQuantizer,
    fit_quantizer,
    row_norms,
    to_matrix,
    l2_normalize,
)
from glossmill.llm.frames import deterministic_sample
from glossmill.operators.ranking import top_n_per_group
from glossmill.scratch import checkpoint

TABLES, SUBSTRING_BITS = 4, 16

_RADIUS_STEP = 8
_CELL_KEY = ["table", "prefix"]
_TILE_KEY = [*_CELL_KEY, "part", "block"]
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class HashIndex:
    """Indexed vectors with their codes, and the Hamming radius that achieves the target recall."""

    rows: DataFrame
    size: int
    coder: BinaryQuantizer
    radius: int


def build_index(
    vectors: DataFrame,
    k: int,
    recall: float = 0.98,
    sample_rows: int = 10_000,
    n_calibration_queries: int = 256,
) -> HashIndex:
    """Index all vectors, fitting the quantizer on at most ``sample_rows`` of them.

    The exact ``k`` nearest neighbours of ``n_calibration_queries`` sampled rows are found by brute
    force over all rows. The index uses the smallest radius that achieves ``recall`` on them.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    dimension, _ = dimension_counts.orderBy(desc("count"), "dimension").first() or (
        1,
        0,
    )
    deduped = checkpoint(_dedup_vectors(valid_vectors, dimension))
    n_vectors = deduped.count()
    if not n_vectors:
        quantizer = BinaryQuantizer(
            np.zeros(dimension), np.zeros((dimension, CODE_BITS))
        )
        return HashIndex(_with_codes(deduped, quantizer), 0, quantizer, CODE_BITS)
    sample = deterministic_sample(deduped, "vec_id", n_vectors, sample_rows).toArrow()
    quantizer = fit_quantizer(to_matrix(sample["embedding"]))
    encoded = checkpoint(_with_codes(deduped, quantizer))
    distances = _true_neighbour_distances(
        encoded, sample[:n_calibration_queries], quantizer, k
    ) or [CODE_BITS]
    return HashIndex(
        encoded,
        n_vectors,
        quantizer,
        int(np.quantile(distances, recall, method="higher")),
    )


def find_nearest_neighbours(
    index: HashIndex, queries: DataFrame, k: int, tile_rows: int = 16_384
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, excluding the query's own id.

    The columns are query_id, rank (1-based), vec_id and score (double-precision cosine similarity).
    Ties are broken by ascending ``vec_id``. Queries with fewer than ``k`` matches are retried with
    a larger radius, up to a full scan.
    """
    pending = checkpoint(
        _with_codes(
            _dedup_vectors(_filter_valid_vectors(queries), len(index.coder.centre)),
            index.coder,
        )
    )
    radius, results = index.radius, None
    while True:
        matches = checkpoint(
            _top_k_per_query(search_radius(index, pending, radius, k, tile_rows), k)
        )
        if radius < CODE_BITS:
            completed_ids = matches.filter(col("rank") == k).select("query_id")
            matches = matches.join(completed_ids, "query_id", "left_semi")
            pending = checkpoint(
                pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
        results = matches if results is None else results.unionByName(matches)
        if radius == CODE_BITS or not pending.count():
            return results.select("query_id", "rank", "vec_id", "score")
        radius = min(radius + _RADIUS_STEP, CODE_BITS)


def search_radius(
    index: HashIndex, queries: DataFrame, radius: int, k: int, tile_rows: int
) -> DataFrame:
    """Return the top ``k`` candidates per tile within Hamming ``radius`` of each encoded query."""
    prefix_bits = min((index.size // tile_rows).bit_length(), SUBSTRING_BITS)
    flip_masks = constant_array(
        mask for mask in range(1 << prefix_bits) if mask.bit_count() <= radius // TABLES
    )
    entries = _assign_cells(index.rows, prefix_bits)
    probes = (
        _assign_cells(queries, prefix_bits)
        .withColumn("flip", explode(flip_masks))
        .filter(bit_count("flip") * TABLES + col("table") <= radius)
        .withColumn("prefix", expr("prefix ^ flip"))
    )

    def count_splits(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(_CELL_KEY).agg(ceil(count("*") / tile_rows).alias(name))

    def hash_salt(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), col(count_col))

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(df: DataFrame, part: Column, block: Column) -> GroupedData:
        columns = [*_TILE_KEY, "vec_id", "code", "embedding"]
        salted = df.join(cell_splits, _CELL_KEY).withColumns(
            {"part": part, "block": block}
        )
        return salted.select(columns).toDF(*columns).groupBy(_TILE_KEY)

    def search_tile(
        key: tuple, tile_probes: pa.Table, tile_entries: pa.Table
    ) -> pa.Table:
        if not (len(tile_probes) and len(tile_entries)):
            return _CANDIDATE_SCHEMA.empty_table()
        return _CellIndex(tile_entries, key[0].as_py(), prefix_bits).search(
            tile_probes, radius, k
        )

    # Safe to broadcast: there are at most TABLES * 2 ** SUBSTRING_BITS cells.
    cell_splits = broadcast(
        checkpoint(
            count_splits(entries, "parts").join(
                count_splits(probes, "blocks"), _CELL_KEY
            )
        )
    )
    return (
        group_by_tile(probes, explode_salts("parts"), hash_salt("blocks"))
        .cogroup(group_by_tile(entries, hash_salt("parts"), explode_salts("blocks")))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "embedding").filter(is_valid)


def _dedup_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    filtered = vectors.filter(F.size("embedding") == dimension)
    return filtered.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _with_codes(vectors: DataFrame, quantizer: BinaryQuantizer) -> DataFrame:
    @arrow_udf("long")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantizer.encode(to_matrix(embeddings)))

    return vectors.withColumn("code", encode("embedding"))


def _true_neighbour_distances(
    encoded: DataFrame, queries: pa.Table, quantizer: BinaryQuantizer, k: int
) -> list[int]:
    """Return the Hamming distances from each query to its ``k`` exact nearest neighbours."""
    vectors = to_matrix(queries["embedding"])
    ids = queries["vec_id"].to_numpy()
    unit_vectors = l2_normalize(vectors)
    codes = quantizer.encode(vectors)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = unit_vectors @ l2_normalize(to_matrix(batch["embedding"])).T
            top_idx = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                :, : k + 1
            ]
            query_idx = np.repeat(np.arange(len(ids)), top_idx.shape[1])
            row_idx = top_idx.ravel()
            yield pa.record_batch(
                {
                    "query_id": ids[query_idx],
                    "vec_id": batch["vec_id"].take(row_idx),
                    "score": scores[query_idx, row_idx],
                    "difference": codes[query_idx] ^ batch["code"].to_numpy()[row_idx],
                }
            )

    schema = "query_id long, vec_id long, score double, difference long"
    nearest = _top_k_per_query(
        encoded.mapInArrow(brute_force_search, schema).filter("query_id != vec_id"), k
    )
    return [
        distance for (distance,) in nearest.select(bit_count("difference")).collect()
    ]


def _assign_cells(encoded: DataFrame, prefix_bits: int) -> DataFrame:
    shift = f"(table + 1) * {SUBSTRING_BITS} - {prefix_bits}"
    prefix = expr(f"shiftrightunsigned(code, {shift}) & {(1 << prefix_bits) - 1}")
    tables = explode(sequence(lit(0), lit(TABLES - 1)))
    return encoded.withColumn("table", tables).withColumn("prefix", prefix)


def _code_substring(codes: np.ndarray, table: int) -> np.ndarray:
    return (codes >> table * SUBSTRING_BITS).astype(np.uint16)


class _CellIndex:
    """Index of rows sharing a substring prefix in one hash table, bucketed by the remaining bits."""

    def __init__(self, entries: pa.Table, table: int, prefix_bits: int):
        self.table = table
        self.n_buckets = 1 << (SUBSTRING_BITS - prefix_bits)
        buckets = _code_substring(entries["code"].to_numpy(), table) & (
            self.n_buckets - 1
        )
        self.sizes = np.bincount(buckets, minlength=self.n_buckets)
        self.starts = np.cumsum(self.sizes) - self.sizes

        entries = entries.take(np.argsort(buckets))
        self.ids = entries["vec_id"].to_numpy()
        self.vectors = to_matrix(entries["embedding"])
        self.codes, self.lengths = entries["code"].to_numpy().view(
            np.uint64
        ), row_norms(self.vectors)

        bit_counts = np.bitwise_count(np.arange(self.n_buckets))
        self.flips_within = [
            np.flatnonzero(bit_counts <= n) for n in range(SUBSTRING_BITS + 1)
        ]

    def probe(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of rows within ``radius`` that match in this table but no earlier one.

        The per-table radii, each plus one, sum to more than ``radius``, so by the pigeonhole
        principle every row within the radius matches in at least one table.
        """
        table_radii = [(radius - table) // TABLES for table in range(TABLES)]
        prefix_diff = (
            int(_code_substring(code ^ self.codes[0], self.table)) // self.n_buckets
        )
        query_bucket = int(_code_substring(code, self.table)) % self.n_buckets
        buckets = (
            query_bucket
            ^ self.flips_within[table_radii[self.table] - prefix_diff.bit_count()]
        )
        rows = concat_ranges(self.starts[buckets], self.sizes[buckets])
        rows = rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]
        for table in range(self.table):
            rows = rows[
                np.bitwise_count(_code_substring(self.codes[rows] ^ code, table))
                > table_radii[table]
            ]
        return rows

    def search(self, queries: pa.Table, radius: int, k: int) -> pa.Table:
        """Rerank each query's candidates by exact cosine similarity and return its top ``k``."""
        vectors = to_matrix(queries["embedding"])
        results = []
        codes = queries["code"].to_numpy().view(np.uint64)
        for query_id, code, vector in zip(queries["vec_id"].to_numpy(), codes, vectors):
            rows = self.probe(code, radius)
            rows = rows[self.ids[rows] != query_id]
            # Sum row by row so that identical vectors get identical scores regardless of position.
            dot_products = (self.vectors[rows] * vector).sum(axis=1)
            scores = dot_products / (self.lengths[rows] * row_norms(vector[None]))
            top_idx = np.lexsort((self.ids[rows], -scores))[:k]
            results.append(
                (
                    np.full(len(top_idx), query_id),
                    self.ids[rows[top_idx]],
                    scores[top_idx],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), schema=_CANDIDATE_SCHEMA
        )
