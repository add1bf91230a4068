"""Train a toxicity classifier on positive and unlabelled examples, and score or filter documents.

No negative labels are required. The loss on clean text is estimated from unlabelled text by
subtracting the toxic fraction given by the class prior, and is clamped at zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, least, lit, log

from snapledger.llm.arrays import (
    to_list_array,
    list_sizes,
    sizes_to_offsets,
    parent_indices,
    mix64,
)
from snapledger.llm.tasks import (
    BLOCK_BYTES,
    map_batches,
    iter_text_blocks,
    make_text_udf,
)
from snapledger.llm.training import Adam, bounded_sample, sigmoid
from snapledger.llm.words import Words
from snapledger.workspace import materialize

# Prefixes of these lengths are used as terms alongside whole words, to cover inflected forms.
_STEM_LENGTHS = (4, 5, 6, 7)
# Term frequencies are per 100 words, smoothed by adding this many words to the text length.
_LENGTH_SMOOTHING_WORDS = 50
# Pseudocount added to each term's unlabelled count, so that 2 out of 2 is not treated as certain.
_UNCERTAINTY_PENALTY = 7
# Cap the bias so that a text with no discriminative terms scores well below the threshold.
_MAX_BIAS = -1.0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. The first three cap sample and model size; the rest control training."""

    max_positives: int = 4000
    max_unlabelled: int = 12_000
    max_terms: int = 2000
    steps: int = 150
    rate: float = 0.4
    ridge: float = 3e-6
    lasso: float = 2e-5
    seed: int = 0


class TermFrequencyMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    text: np.ndarray
    term: np.ndarray
    rate: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the frequencies of a fixed vocabulary of hashed terms."""

    terms: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        text_idx, term_idx, freqs = _term_frequency_matrix(self.terms, texts)
        margins = (
            np.bincount(text_idx, self.weights[term_idx] * freqs, len(texts))
            + self.bias
        )
        return pa.array(sigmoid(margins))


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model using the `docs` in `toxic_ids` as positives and all `docs` as unlabelled text.

    `prior` is the fraction of all documents that are toxic. Exact and near duplicates count once,
    and texts with no words are ignored. With no positive examples, the model flags nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    spark = docs.sparkSession
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    sample = _sample_training_examples(
        texts, toxic_ids.select(col(id_col).alias("id")), settings
    )
    terms, confidence = _select_discriminative_terms(sample, prior, settings.max_terms)
    if terms.empty:
        return ToxicityModel(terms, confidence, -np.inf)

    term_freq_udf = make_text_udf(
        spark, terms, _term_frequency_lists, "array<struct<term: int, rate: float>>"
    )
    examples = sample.select(
        "signature", "confirmed", term_freq_udf("text").alias("rates")
    ).toArrow()
    examples = examples.sort_by(
        [("confirmed", "ascending"), ("signature", "ascending")]
    )
    features = examples["rates"].combine_chunks()
    term_idx, freqs = (field.to_numpy() for field in features.flatten().flatten())
    matrix = TermFrequencyMatrix(
        parent_indices(sizes_to_offsets(list_sizes(features))),
        term_idx,
        freqs * confidence[term_idx],
    )
    weights, bias = minimise_risk(
        matrix, examples["confirmed"].to_numpy(), prior, settings
    )
    return ToxicityModel(terms, weights * confidence, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, which is 1 if the score is at least 0.5.

    Scores depend only on the text, which is never truncated, so duplicates score the same. Null
    and empty texts get the model's minimum score. Existing columns with these two names are
    overwritten, all others are preserved, and empty input gives empty output.
    """
    score = _score_column(docs, model, text_col)
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with all of their columns unchanged."""
    return docs.where(_score_column(docs, model, text_col) < threshold)


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative logistic risk with respect to each example's margin.

    The risk is `prior * loss(positives as toxic) + max(0, loss on clean text)`, and the loss on
    clean text is `loss(unlabelled as clean) - prior * loss(positives as clean)`.
    """
    probs = sigmoid(margins)
    toxic_weights = is_positive * prior / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights
    clean_loss = clean_weights @ np.logaddexp(0, margins)
    return (clean_loss > 0) * clean_weights * probs - toxic_weights * (1 - probs)


def minimise_risk(
    matrix: TermFrequencyMatrix,
    is_positive: np.ndarray,
    prior: float,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Fit (weights, bias). Weights are kept non-negative so that no term can offset a toxic one."""
    text_idx, term_idx, freqs = matrix
    weights = np.zeros(term_idx.max() + 1)
    bias = np.array([2 * _MAX_BIAS])
    optimizer = Adam([weights, bias])
    for step in range(settings.steps):
        margins = (
            np.bincount(text_idx, weights[term_idx] * freqs, len(is_positive)) + bias
        )
        margin_grads = risk_gradients(margins, is_positive, prior)
        penalty_grads = settings.ridge * weights + settings.lasso
        weight_grads = (
            np.bincount(term_idx, margin_grads[text_idx] * freqs) + penalty_grads
        )
        optimizer.step(
            [weight_grads, margin_grads.sum()],
            settings.rate * (1 - step / settings.steps),
        )
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, _MAX_BIAS, out=bias)
    return weights, bias.item()


def _score_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    return make_text_udf(docs.sparkSession, model, ToxicityModel.scores, "double")(
        text_col
    )


def _sample_training_examples(
    texts: DataFrame, toxic_ids: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample (confirmed, signature, text) rows. A positive may also appear as an unlabelled row."""
    positives = bounded_sample(toxic_ids, "id", settings.max_positives, settings.seed)
    unlabelled = bounded_sample(
        texts.select("id"), "id", settings.max_unlabelled, settings.seed
    )
    sampled_ids = positives.withColumn("confirmed", lit(True)).union(
        unlabelled.withColumn("confirmed", lit(False))
    )
    signature_udf = make_text_udf(
        texts.sparkSession, None, _minhash_signatures, "bigint"
    )
    with_signatures = texts.join(broadcast(sampled_ids), "id").withColumn(
        "signature", signature_udf("text")
    )
    deduplicated = with_signatures.groupBy("confirmed", "signature").agg(
        F.min("text").alias("text")
    )
    return materialize(deduplicated).where(col("signature").isNotNull())


def _select_discriminative_terms(
    sample: DataFrame, prior: float, max_terms: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the terms most significantly overrepresented in positives, with confidence weights."""
    is_positive = col("confirmed")
    num_positives, num_unlabelled = sample.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    if not num_positives or not num_unlabelled:
        return pd.Index([], np.int64), np.empty(0)
    partial_counts = map_batches(
        sample, _count_document_frequencies, "term bigint, hits bigint, uses bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("hits").alias("hits"), F.sum("uses").alias("uses")
    )
    positive_hits = col("hits")
    unlabelled_hits = col("uses") - col("hits")
    expected_hits = (unlabelled_hits + 1) * num_positives / num_unlabelled
    log_likelihood_ratio = (
        positive_hits * log(positive_hits / expected_hits)
        - positive_hits
        + expected_hits
    )
    # Estimate P(toxic | term) by Bayes' rule, with shrinkage for rare terms.
    precision = least(
        prior
        * positive_hits
        / num_positives
        / ((unlabelled_hits + _UNCERTAINTY_PENALTY) / num_unlabelled),
        lit(1.0),
    )
    top_terms = (
        term_counts.where((positive_hits >= 2) & (positive_hits > expected_hits))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term", F.pow(precision, 1.5).alias("trust"))
        .toArrow()
    )
    return pd.Index(top_terms["term"].to_numpy()), top_terms["trust"].to_numpy()


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, hash) for every word and stem."""
    text_idx = parent_indices(words.offsets)
    stems = [words.stems(length) for length in _STEM_LENGTHS]
    all_text_idx = np.concatenate(
        [text_idx, *(text_idx[word_idx] for word_idx, _ in stems)]
    )
    return all_text_idx, np.concatenate(
        [words.hashes(), *(hashes for _, hashes in stems)]
    )


def _term_frequency_matrix(terms: pd.Index, texts: pa.Array) -> TermFrequencyMatrix:
    words = Words(texts)
    text_idx, hashes = _hash_terms(words)
    term_idx = terms.get_indexer(hashes)
    flat_idx, counts = np.unique(
        (text_idx * len(terms) + term_idx)[term_idx >= 0], return_counts=True
    )
    text_idx, term_idx = np.divmod(flat_idx, max(len(terms), 1))
    return TermFrequencyMatrix(
        text_idx,
        term_idx,
        100 * counts / (np.diff(words.offsets)[text_idx] + _LENGTH_SMOOTHING_WORDS),
    )


def _term_frequency_lists(terms: pd.Index, texts: pa.Array) -> pa.Array:
    text_idx, term_idx, freqs = _term_frequency_matrix(terms, texts)
    fields = [term_idx.astype(np.int32), freqs.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, names=["term", "rate"])
    return to_list_array(np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries)


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency overall (`uses`) and among positives (`hits`)."""
    for row_slice in iter_text_blocks(batch["text"], 8 * BLOCK_BYTES):
        text_idx, hashes = _hash_terms(Words(batch["text"][row_slice]))
        term_idx, unique_terms = pd.factorize(hashes)
        text_idx, term_idx = np.divmod(
            pd.unique(text_idx * len(unique_terms) + term_idx), len(unique_terms)
        )
        is_positive = batch["confirmed"][row_slice].to_numpy(zero_copy_only=False)[
            text_idx
        ]
        positive_hits = np.bincount(term_idx[is_positive], minlength=len(unique_terms))
        yield pa.record_batch(
            {"term": unique_terms, "hits": positive_hits, "uses": np.bincount(term_idx)}
        )


def _minhash_signatures(_: None, texts: pa.Array) -> pa.Array:
    """Return each text's minimum three-word shingle hash, which near duplicates usually share."""
    words = Words(texts)
    text_idx = parent_indices(words.offsets)
    hashes = words.hashes().view(np.uint64)
    shingles = hashes
    for _ in range(2):
        has_prev_word = np.diff(text_idx, prepend=-1) == 0
        shingles = mix64(np.roll(shingles, 1) * has_prev_word + hashes)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_idx, shingles.view(np.int64))
    return pa.array(min_hashes, mask=np.diff(words.offsets) == 0)
