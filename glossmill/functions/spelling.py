"""The spelling distance between a word and its translation."""

from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from glossmill.schemas import DOUBLE

# For translations at least this long, difflib's autojunk heuristic skips frequent characters.
_LONG_TRANSLATION_CHARS = 200


@arrow_udf(DOUBLE)
def similarity_score(words: pa.Array, translations: pa.Array) -> pa.Array:
    """Apply ``spelling_distance`` to two string columns, returning null if either value is null."""
    pairs = list(
        zip(
            *(column.to_numpy(zero_copy_only=False) for column in (words, translations))
        )
    )
    distances = {
        pair: spelling_distance(*pair) for pair in set(pairs) if None not in pair
    }
    return pa.array([distances.get(pair) for pair in pairs], pa.float64())


def spelling_distance(word: str, translation: str) -> float:
    """Return one minus the Ratcliff/Obershelp ratio: 0 if equal, 1 if no characters match.

    The measure is asymmetric: it is 0.75 for ``(tide, diet)`` but 0.5 for ``(diet, tide)``.
    """
    if len(translation) >= _LONG_TRANSLATION_CHARS:
        return 1.0 - SequenceMatcher(a=word, b=translation).ratio()
    if word == translation:
        return 0.0
    return 1.0 - 2.0 * _count_matching_chars(word, translation) / (
        len(word) + len(translation)
    )


def _count_matching_chars(word: str, translation: str) -> int:
    """Count the characters in the longest common substring, then repeat on both sides of it.

    Substring search finds the same matching blocks as difflib, several times faster on short text.
    """
    match_count = 0
    stack = [(word, translation)]
    while stack:
        left, right = stack.pop()
        start = size = 0
        for end in range(1, len(left) + 1):
            if left[end - size - 1 : end] in right:
                size += 1
                start = end - size
        if size:
            match_count += size
            before, _, after = right.partition(left[start : start + size])
            if before and start:
                stack.append((left[:start], before))
            if after and start + size < len(left):
                stack.append((left[start + size :], after))
    return match_count
