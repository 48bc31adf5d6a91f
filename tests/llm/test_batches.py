"""Tests that word hashes are equal if and only if the words are equal."""

from hypothesis import example, given, settings
from hypothesis import strategies as st

from glossmill.llm.batches import hash_words

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"abcdefg",
    b"\x00",
    b"\x08",
    b"\x0e",
    b"\xff",
    b" ",
    b"\t",
    b"\r\n",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join), max_size=8
)
NEAR_DUPLICATE_TEXTS = [
    b"a" * i + fragment + b"a" * j
    for i in range(20)
    for j in range(20)
    for fragment in BYTE_FRAGMENTS
]


@given(TEXTS)
@example(NEAR_DUPLICATE_TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_collision_free_and_position_independent(texts):
    hashes, word_counts = hash_words(texts)
    words = [word for text in texts for word in text.split()]
    assert word_counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
