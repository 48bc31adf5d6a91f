"""Score toxicity with two Kneser-Ney bigram models, one for toxic and one for ordinary texts.

Independently trained models would differ mostly by sampling noise on rare words, so class-specific
Kneser-Ney estimates are kept only for n-grams that differ significantly between the classes. All
others back off from the bigram to per-class continuation counts, then to continuation counts shared
by both classes. A logistic regression fitted on the training examples maps each text's per-token
log-likelihood ratio to a score between 0 and 1.

Tokens are lowercased runs of letters and digits, split into five-character subwords so that
inflected forms share a stem. An end token is appended, so empty and null texts are scored too. Only
the text is scored, so null and duplicate ids need no special handling. Null labels are ignored, and
a document with conflicting labels is treated as toxic. If either class has no examples, every text
gets the smoothed fraction of toxic examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    expr,
    least,
    lit,
    log,
    try_divide,
    when,
)

from glossmill.llm import batches as B
from glossmill.llm.frames import deterministic_sample
from glossmill.operators.joins import join_lookup
from glossmill.scratch import materialize_table

DISCOUNT = 0.75
# Critical value of the G statistic at p = 0.0001.
MIN_SIGNIFICANCE = 15.14
MAX_CONTEXTS = 32
SUBWORD_CHARS = 5

_CLASSES = ("ordinary", "toxic")
_VOTE_SCALE = 1000

# Sorted hash keys and their natural-log values, one column per class.
LogProbTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Both models in back-off form: P(w | v) is bigrams[v, w], or else backoffs[v] * words[w]."""

    words: LogProbTable
    unknown_word: np.ndarray
    bigrams: LogProbTable
    backoffs: LogProbTable
    slope: float = 0.0
    intercept: float = 0.0


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic as 0 or 1), using at most ``max_examples`` per class.

    The model stores every word and significant bigram in the examples, so its broadcast size scales
    with the training sample rather than the corpus.
    """
    examples, class_weights = _sample_training_examples(docs, labels, max_examples)
    bigram_counts = materialize_table(
        examples.mapInArrow(
            _extract_bigrams, "context long, word long, label int, setting int"
        )
        .groupBy("context", "word")
        .agg(
            *(
                count_if(col("label") == i).alias(name)
                for i, name in enumerate(_CLASSES)
            ),
            expr("bit_count(bit_or(shiftleft(1L, setting))) AS settings"),
        )
    )
    words, unknown_word = _fit_continuation_probs(bigram_counts)
    bigrams, backoffs = _fit_bigram_probs(bigram_counts, words, unknown_word)
    model = ToxicityModel(words, unknown_word, bigrams, backoffs)
    histogram = (
        _compute_log_likelihoods(examples, model, "label int")
        .groupBy(F.round(_log_likelihood_ratio(), 4).alias("evidence"), "label")
        .count()
        .toArrow()
        .sort_by([("evidence", "ascending"), ("label", "ascending")])
    )
    log_ratio, label, count = (column.to_numpy() for column in histogram.columns)
    slope, intercept = fit_logistic(log_ratio, label, count * class_weights[label])
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, ordinary_likelihood, toxic_likelihood (mean logs per token) and score."""
    score = 1 / (1 + exp(-model.slope * _log_likelihood_ratio() - model.intercept))
    likelihoods = _compute_log_likelihoods(
        docs.select("doc_id", "text"), model, "doc_id long"
    )
    return likelihoods.withColumn("score", score)


def fit_logistic(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit P(label = 1 | x) by Newton's method and return the slope and intercept."""
    if len(set(labels.tolist())) < 2 or x.std() < 1e-12:
        return 0.0, float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    features = np.stack([x / x.std(), np.ones(len(x))], axis=1)
    # A small L2 penalty keeps the slope finite when the classes are perfectly separable.
    penalty, coef = np.diag([1e-3, 1e-9]), np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(features @ coef / 2)) / 2
        gradient = features.T @ (weights * (predicted - labels)) + penalty @ coef
        hessian = (
            features.T * (weights * predicted * (1 - predicted)) @ features + penalty
        )
        coef -= np.linalg.solve(hessian, gradient)
    return float(coef[0] / x.std()), float(coef[1])


def _log_likelihood_ratio() -> Column:
    return col("toxic_likelihood") - col("ordinary_likelihood")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, np.ndarray]:
    """Return sampled (label, text) rows and each class's weight, its inverse sampling rate."""
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    class_sizes = {0: 0, 1: 0} | dict(doc_labels.groupBy("label").count().collect())
    samples = [
        deterministic_sample(
            doc_labels.where(col("label") == label), "doc_id", size, limit
        )
        for label, size in class_sizes.items()
    ]
    sampled_labels = broadcast(reduce(DataFrame.union, samples))
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("label", "text")
    )
    return materialize_table(examples), np.array(
        [max(size / limit, 1) for size in class_sizes.values()]
    )


def _tokenize(texts: pa.Array) -> B.TokenStream:
    lowercased = pa.array(
        [text.decode(errors="replace").lower() for text in B.to_utf8_bytes(texts)]
    )
    cleaned = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN\s]+", " ")
    subwords = pc.replace_substring_regex(cleaned, rf"\S{{{SUBWORD_CHARS}}}", r"\0 ")
    return B.TokenStream(B.to_utf8_bytes(subwords))


def _extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in B.iter_chunks(batches):
        stream = _tokenize(chunk["text"])
        tokens = stream.tokens.view(np.int64)
        target_indices = np.flatnonzero(stream.positions)
        yield pa.record_batch(
            {
                "context": tokens[target_indices - 1],
                "word": tokens[target_indices],
                "label": np.repeat(chunk["label"].to_numpy(), stream.predicted),
                "setting": (tokens[target_indices - 2] % MAX_CONTEXTS).astype(np.int32),
            }
        )


def _g_statistic(
    toxic_share: Column, n_contexts: Column, expected_share: float
) -> Column:
    """Return the G statistic of an n-gram's toxic share against the share across all n-grams.

    Occurrences after the same token count as one observation, so duplicates and repetition do not
    inflate significance. Observations are capped, so a slight class imbalance in a frequent n-gram
    is not significant either.
    """
    if not 0 < expected_share < 1:
        return lit(0.0)
    cells = ((toxic_share, expected_share), (1 - toxic_share, 1 - expected_share))
    divergence = sum(when(p > 0, p * log(p / q)).otherwise(0) for p, q in cells)
    return 2 * least(n_contexts, lit(MAX_CONTEXTS)) * divergence


def _fit_continuation_probs(
    bigram_counts: DataFrame,
) -> tuple[LogProbTable, np.ndarray]:
    """Estimate each word's continuation probability from its number of distinct preceding words.

    For the significance test, each distinct bigram ending in the word contributes one vote, split
    proportionally between the classes.
    """
    toxic_vote = F.round(
        _VOTE_SCALE * col("toxic") / (col("ordinary") + col("toxic"))
    ).cast("long")
    word_counts = materialize_table(
        bigram_counts.groupBy("word").agg(
            *(count_if(col(name) > 0).alias(name) for name in _CLASSES),
            F.count("*").alias("shared"),
            F.sum(toxic_vote).alias("votes"),
        )
    )
    totals = word_counts.agg(
        *(coalesce(F.sum(name), lit(0)) for name in ("votes", "shared")),
        F.count("*"),
        array(*(coalesce(F.sum(name), lit(0)) for name in _CLASSES)),
        array(*(count_if(col(name) > 0) for name in _CLASSES)),
    )
    toxic_votes, shared_total, vocab_size, class_totals, class_vocab_sizes = map(
        np.array, totals.first()
    )
    expected_share = float(toxic_votes / _VOTE_SCALE / max(shared_total, 1))
    toxic_share = col("votes") / _VOTE_SCALE / col("shared")
    is_significant = (
        _g_statistic(toxic_share, col("shared"), expected_share) >= MIN_SIGNIFICANCE
    )
    words_pdf = (
        word_counts.withColumn("is_own", is_significant)
        .orderBy(desc("is_own"), desc("shared"), "word")
        .toArrow()
        .to_pandas()
    )

    def apply_discount(count, total, n_distinct):
        return (
            np.maximum(count - DISCOUNT, 0) + DISCOUNT * n_distinct / (vocab_size + 1)
        ) / total

    significant_mask = words_pdf["is_own"].to_numpy(bool)
    shared_probs = apply_discount(
        words_pdf["shared"].to_numpy(), shared_total, vocab_size
    )
    class_probs = apply_discount(
        words_pdf.loc[significant_mask, list(_CLASSES)].to_numpy(),
        class_totals,
        class_vocab_sizes,
    )
    backoff_weights = (1 - class_probs.sum(axis=0)) / (
        1 - shared_probs[significant_mask].sum()
    )
    probabilities = np.outer(shared_probs, backoff_weights)
    probabilities[significant_mask] = class_probs
    unknown_probs = backoff_weights * (1 - shared_probs.sum())
    return _build_log_prob_table(
        _to_hash_array(words_pdf["word"]), probabilities
    ), np.log(unknown_probs)


def _fit_bigram_probs(
    bigram_counts: DataFrame, words: LogProbTable, unknown_word: np.ndarray
) -> tuple[LogProbTable, LogProbTable]:
    """Return the significant bigrams and the back-off weights that normalize their contexts."""
    total = col("ordinary") + col("toxic")
    expected_share = (
        bigram_counts.agg(try_divide(F.sum("toxic"), F.sum(total))).first()[0] or 0.0
    )
    context_stats = bigram_counts.groupBy("context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in _CLASSES),
        *(count_if(col(name) > 0).alias(f"{name}_followers") for name in _CLASSES),
    )
    significance = _g_statistic(col("toxic") / total, col("settings"), expected_share)
    bigrams_pdf = (
        join_lookup(
            bigram_counts.where(significance >= MIN_SIGNIFICANCE),
            context_stats,
            ["context"],
        )
        .orderBy(significance.desc(), "context", "word")
        .toArrow()
        .to_pandas()
    )
    counts, context_totals, n_successors = (
        bigrams_pdf[[name + suffix for name in _CLASSES]].to_numpy(float)
        for suffix in ("", "_total", "_followers")
    )
    context = _to_hash_array(bigrams_pdf["context"])
    word = _to_hash_array(bigrams_pdf["word"])
    unigram_probs = np.exp(_lookup_log_probs(words, word, unknown_word))
    interpolated = (
        np.maximum(counts - DISCOUNT, 0) + DISCOUNT * n_successors * unigram_probs
    )
    bigram_probs = np.where(
        context_totals > 0, interpolated / np.maximum(context_totals, 1), unigram_probs
    )
    remaining_mass = (
        1
        - pd.DataFrame(np.hstack([bigram_probs, unigram_probs])).groupby(context).sum()
    )
    backoffs = remaining_mass.to_numpy()[:, :2] / remaining_mass.to_numpy()[:, 2:]
    return _build_log_prob_table(
        B.hash_pairs(context, word), bigram_probs
    ), _build_log_prob_table(np.unique(context), backoffs)


def _compute_log_likelihoods(
    df: DataFrame, model: ToxicityModel, passthrough_schema: str
) -> DataFrame:
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        (model.words, model.unknown_word, model.bigrams, model.backoffs)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, unknown_word, bigrams, backoffs = broadcast_tables.value
        for chunk in B.iter_chunks(batches):
            stream = _tokenize(chunk["text"])
            word = stream.tokens
            context = np.roll(stream.tokens, 1)
            backoff_log_probs = _lookup_log_probs(
                backoffs, context, 0.0
            ) + _lookup_log_probs(words, word, unknown_word)
            token_log_probs = _lookup_log_probs(
                bigrams, B.hash_pairs(context, word), backoff_log_probs
            )
            scored = chunk.drop_columns("text")
            for name, values in zip(_CLASSES, token_log_probs.T):
                mean = stream.totals(values) / stream.predicted
                scored = scored.append_column(f"{name}_likelihood", pa.array(mean))
            yield scored

    schema = (
        f"{passthrough_schema}, ordinary_likelihood double, toxic_likelihood double"
    )
    return df.mapInArrow(score_partition, schema)


def _to_hash_array(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def _build_log_prob_table(keys: np.ndarray, probabilities: np.ndarray) -> LogProbTable:
    order = np.argsort(keys)
    return keys[order], np.log(probabilities[order])


def _lookup_log_probs(
    table: LogProbTable, keys: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    values = np.full((len(keys), len(_CLASSES)), default)
    indices = pd.Index(table[0]).get_indexer(keys)
    values[indices >= 0] = table[1][indices[indices >= 0]]
    return values
