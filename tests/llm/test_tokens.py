"""Tests that the fast-path encoder produces the same token IDs as the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from glossmill.llm.tokens import (
    Encoder,
    count_tokens,
    pack_ids,
    build_single_token_lookup,
    tokenizer_path,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, make_edge_case_rows

FRAGMENTS = st.sampled_from(
    [*filter(None, EDGE_CASE_TEXTS), "'s", "'LL", " ", "\u0301", "Σ", "7", "é"]
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_same_ids(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    encoder = Encoder(tokenizer.to_str(), build_single_token_lookup(tokenizer))

    def compare(*texts: str) -> None:
        expected = [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    return compare


@settings(max_examples=500, deadline=None)
@given(parts=st.lists(st.text(max_size=6) | FRAGMENTS, max_size=8))
def test_encoder_matches_tokenizer_on_arbitrary_text(assert_same_ids, parts):
    assert_same_ids("".join(parts), *parts)


def test_encoder_matches_tokenizer_on_latin_characters(assert_same_ids):
    for character in map(chr, range(0x400)):
        assert_same_ids("{0} a{0}B 1{0}2 ?{0}! '{0}{0}".format(character))


def test_single_token_lookup_excludes_entries_that_encode_to_multiple_tokens():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert set(build_single_token_lookup(tokenizer)) == set(vocabulary) - {"abc"}


@pytest.mark.parametrize("rows", [make_edge_case_rows(0), []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, rows):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (i, len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t in rows
    ]
    assert_same_rows(count_tokens(make_documents_df(spark, rows), path), expected)
