"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most d bits match in at least b - d of any b blocks. Each choice of
b - d blocks is therefore a join key, and Hamming distance is only verified for fingerprints that
share a key (Manku et al., 2007). There are no false negatives. Fingerprints are deduplicated
first, skewed keys are split across tiles of bounded size, and each tile returns a spanning forest
instead of all matching pairs.

Texts without words have fingerprint 0 and are matched like any other. Rows are matched on text
alone; a component containing only null ids has a null ``component_id``.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from glossmill.llm.batches import iter_chunks, to_utf8_bytes
from glossmill.llm.components import component_roots, merge_components
from glossmill.llm.frames import broadcast_if_small
from glossmill.operators.joins import join_lookup
from glossmill.scratch import checkpoint

FINGERPRINT_BITS = 64


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return doc_id, text_hash, fingerprint (a long), root and component_id for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``root`` is
    the smallest fingerprint in the connected component, and ``component_id`` the smallest
    ``doc_id``. ``tile_rows`` controls the size of each unit of work and does not affect the result.
    """

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in to_utf8_bytes(chunk["text"])
            ]
            signed = np.array(fingerprints, np.uint64).view(np.int64)
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(signed)
            )

    hashed_df = checkpoint(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), "text").mapInArrow(
            add_fingerprints, "doc_id long, text_hash long, fingerprint long"
        )
    )
    fingerprints_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = component_roots(close_links(fingerprints_df, max_distance, tile_rows))
    with_roots_df = fingerprints_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = join_lookup(with_roots_df, component_ids, ["root"])
    return join_lookup(hashed_df, components_df, ["fingerprint"]).select(
        *hashed_df.columns, "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest id, even if it is duplicated."""
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    canonical_df = (
        simhash_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(first_doc)
    )

    def build_join_key(doc_id: Column, text_hash: Column) -> Column:
        """Build a single-column key, so that the join and the deduplication share one shuffle."""
        return concat_ws(":", doc_id, text_hash).alias("key")

    canonical_keys = canonical_df.select(
        build_join_key(col("first.doc_id"), col("first.text_hash"))
    )
    keyed_df = docs.select(
        build_join_key(col("doc_id"), xxhash64("text")), struct("*").alias("row")
    )
    return (
        keyed_df.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its XXH64 (seed 42) shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    The block count grows until a mask has about as many possible values as there are fingerprints,
    which keeps false-positive candidates rare at any scale. This affects performance, not results.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS // 8:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS // 8}")
    key_bits = min(num_fingerprints.bit_length(), FINGERPRINT_BITS // 2)
    num_blocks = max_distance + 2
    while FINGERPRINT_BITS * (num_blocks - max_distance) // num_blocks < key_bits:
        num_blocks += 1
    boundaries = [
        1 << FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1)
    ]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def close_links(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (node, other) spanning the near-duplicate components of distinct fingerprints.

    Keys are hashed into cells that average half a tile. An oversized cell is split into parts, and
    each pair of parts is compared in its own tile.
    """
    num_fingerprints = fingerprints_df.count()
    masks = (
        np.array(build_block_masks(max_distance, num_fingerprints), np.uint64)
        .view(np.int64)
        .tolist()
    )
    num_cells = 2 * num_fingerprints * len(masks) // tile_rows + 1
    keyed_df = (
        fingerprints_df.select(
            "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
        )
        .select("fingerprint", expr("xxhash64(mask, fingerprint & mask) AS key"))
        .withColumn("cell", pmod("key", lit(num_cells)))
    )
    parts_per_cell = keyed_df.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    skewed_cells = checkpoint(parts_per_cell.filter("parts > 1"))
    num_parts = coalesce("parts", lit(1))
    tiled_df = (
        keyed_df.join(broadcast_if_small(skewed_cells), "cell", "left")
        .withColumn("part", pmod(xxhash64("fingerprint"), num_parts))
        .withColumn("partner", explode(sequence(lit(0), num_parts - 1)))
        .filter((col("part") != col("partner")) | (num_parts == 1))
        .selectExpr(
            "xxhash64(cell, least(part, partner), greatest(part, partner)) AS tile",
            "key",
            "fingerprint",
        )
    )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        keys = tile["key"].to_numpy()
        fingerprints = tile["fingerprint"].to_numpy()
        return _spanning_forest(keys, fingerprints, max_distance)

    return tiled_df.groupBy("tile").applyInArrow(
        verify_candidates, "node long, other long"
    )


def _spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.Table:
    """Compare fingerprints that share a key, and connect each to the smallest in its component."""
    order = np.lexsort((fingerprints, keys))
    keys = keys[order]
    fingerprints = fingerprints[order]
    bits = fingerprints.view(np.uint64)
    labels = np.arange(len(keys))
    remaining_in_group = np.searchsorted(keys, keys, side="right") - labels - 1
    left = np.arange(len(keys))
    for offset in range(1, remaining_in_group.max() + 1):
        left = left[remaining_in_group[left] >= offset]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        labels = merge_components(labels, matches, matches + offset)
    non_roots = np.flatnonzero(fingerprints[labels] != fingerprints)
    return pa.table(
        {"node": fingerprints[non_roots], "other": fingerprints[labels[non_roots]]}
    )
