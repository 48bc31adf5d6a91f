"""Brute-force reference implementations that share no code with the corpus operators."""

import math
from collections import Counter

import numpy as np
import xxhash

from tests.llm.corpora import lower_ascii, split_words

SMOOTHING_PRIOR = 5.0


def reference_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + j
        for i, window in enumerate(windows)
        if counts[window] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    simhash = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(simhash)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_component_roots(fingerprints: set[int]) -> dict[int, int]:
    roots = {}
    for start in sorted(fingerprints):
        queue = [] if start in roots else [start]
        roots.setdefault(start, start)
        for node in queue:
            neighbours = [
                x
                for x in fingerprints - roots.keys()
                if ((x ^ node) % 2**64).bit_count() <= 4
            ]
            roots |= dict.fromkeys(neighbours, start)
            queue += neighbours
    return roots


def reference_substring_removal(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for window in get_windows(doc_id, text):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, window in enumerate(get_windows(doc_id, text))
            if min_doc_ids[window] < doc_id
        ]
        removed_positions, words = {
            i + j for i in starts for j in range(window_size)
        }, split_words(text)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), sorted(removed_positions), remaining_words))
    return results


def reference_ngram_scores(
    training_rows: list[tuple], rows: list[tuple], order: int
) -> list[tuple]:
    def get_ngrams(text):
        tokens = (None, *split_words(lower_ascii(text)), None)
        ends = range(2, len(tokens) + 1)
        return [
            [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
            for end in ends
        ]

    def get_quantised_count(ngram):
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    counts = Counter(
        ngram
        for _, text in training_rows
        for ngrams in get_ngrams(text)
        for ngram in ngrams
    )
    smoothed_total = 1 + sum(
        count + 1 for ngram, count in counts.items() if len(ngram) == 1
    )
    results = []
    for doc_id, text in rows:
        unigram_counts, score = [
            counts[unigram] for unigram, *_ in get_ngrams(text)
        ], 0.0
        for unigram, *higher_order_ngrams in get_ngrams(text):
            probability = (get_quantised_count(unigram) + 1) / smoothed_total
            for ngram in higher_order_ngrams:
                context_count = get_quantised_count(ngram[:-1])
                probability = (
                    get_quantised_count(ngram) + SMOOTHING_PRIOR * probability
                ) / (context_count + SMOOTHING_PRIOR)
            score += math.log10(probability)
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        results.append(
            (
                doc_id,
                len(unigram_counts),
                sum(count > 0 for count in unigram_counts),
                unigram_score,
                score,
            )
        )
    return results


def exact_nearest_neighbours(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest = [int(i) for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        results += [
            (query_id, rank, i, float(scores[i])) for rank, i in enumerate(nearest, 1)
        ]
    return results


def reference_mix_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped
