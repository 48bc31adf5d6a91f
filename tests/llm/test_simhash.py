"""Tests that SimHash fingerprints and connected components match an all-pairs reference."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from glossmill.llm.components import component_roots
from glossmill.llm.simhash import (
    build_block_masks,
    close_links,
    drop_near_duplicates,
    simhash_components,
)
from tests.helpers import assert_same_rows
from tests.llm.brute_force import (
    reference_fingerprint,
    reference_component_roots,
    to_signed_int64,
)
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_words,
)


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(6), []
    for _ in range(12):
        words = generate_words(rng, 400)
        for _ in range(rng.randrange(1, 15)):
            texts += [" ".join(words), "\n".join(words).upper()][: rng.randrange(1, 3)]
            words[rng.randrange(400)] = "edited"
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *make_edge_case_rows(1000)]


def test_components_match_all_pairs_reference(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(set(fingerprints))
    first_row_by_root = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        first_row_by_root.setdefault(roots[fingerprint], row)
    assert len(first_row_by_root) < len(roots) - 20
    docs = make_documents_df(spark, rows)
    expected = [
        (doc_id, fingerprint, first_row_by_root[roots[fingerprint]][0])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(simhash_components(docs).drop("text_hash", "root"), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), first_row_by_root.values()
    )


@pytest.mark.parametrize("tile_rows", [24, 4096])
def test_skewed_key_preserves_connectivity(spark, tile_rows):
    rng = random.Random(7)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(base_fingerprint ^ rng.getrandbits(22)) for _ in range(250)
    }
    fingerprints |= {
        to_signed_int64(
            base_fingerprint ^ sum(1 << b for b in rng.sample(range(64), 3))
        )
        for _ in range(40)
    }
    fingerprints_df = make_df(spark, zip(fingerprints), fingerprint=pa.int64())
    expected = [
        (node, root)
        for node, root in reference_component_roots(fingerprints).items()
        if node != root
    ]
    assert 20 < len(expected) < len(fingerprints) - 20
    assert_same_rows(
        component_roots(close_links(fingerprints_df, 4, tile_rows)), expected
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_at_least_one_mask_is_unaffected_by_four_bit_flips(count):
    masks = build_block_masks(4, count)
    for flipped_bits in combinations(range(0, 64, 3), 4):
        difference = sum(1 << bit for bit in flipped_bits)
        assert any(not difference & mask for mask in masks)


def test_long_path_forms_single_component(spark):
    nodes = random.Random(8).sample(range(-500, 500), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots = component_roots(make_df(spark, edges, node=pa.int64(), other=pa.int64()))
    assert_same_rows(
        roots, [(node, min(nodes)) for node in nodes if node != min(nodes)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
