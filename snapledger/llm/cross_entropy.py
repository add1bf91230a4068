"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The target and background word n-gram models share a vocabulary and smoothing method. The
background model is trained on all documents, and the target model on a selected subset.

The vocabulary and models stay distributed. Each block of documents sends its distinct words and
their counts to the shards that own them. Each shard aggregates the counts, assigns token ids to its
words and responds with ids and totals. N-gram counts are resolved the same way before the block is
scored. Pre-aggregation means even the most frequent key is shuffled only once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, monotonically_increasing_id

from snapledger.llm.arrays import (
    to_list_array,
    encode_varints,
    decode_varints,
    sizes_to_offsets,
    parent_indices,
    compress_int64,
    mix64,
    decompress_int64,
)
from snapledger.llm.tasks import map_batches, iter_text_blocks
from snapledger.llm.words import Words
from snapledger.session import shuffle_partitions
from snapledger.workspace import materialize, write_intermediate

# Column indices of the target and background counts.
TARGET, BACKGROUND = 0, 1
_COUNT_COLUMNS = ("target", "all")

# Marks the end of a text and serves as its start context. Its word hash is also 0.
_BOUNDARY_TOKEN = 0
# Shared by all out-of-vocabulary words. In-vocabulary words have higher token ids.
_UNKNOWN_TOKEN = 1
_MIN_WORD_COUNT = 2
# An n-gram's token ids are packed into its key if they fit in this many bits, otherwise hashed.
_KEY_BITS = 63
_SHARDS_PER_TASK = 2
_BLOCK_SCHEMA = "ids array<long>, in_target array<boolean>"
_WORD_BLOCK_SCHEMA = (
    f"{_BLOCK_SCHEMA}, words binary, places binary, n_words long, n_target long"
)
_TOKEN_BLOCK_SCHEMA = (
    f"block long, {_BLOCK_SCHEMA}, tokens binary, counts binary, known long, highest long, "
    "corpus array<long>, texts array<long>, unknown array<long>"
)
_REQUEST_SCHEMA = "shard long, block long, steps binary, target binary, all binary"
_RESPONSE_SCHEMA = "shard long, block long, target binary, all binary"
_WORD_RESPONSE_SCHEMA = f"{_RESPONSE_SCHEMA}, tokens binary, known long"
_RESULT_SCHEMA = (
    "id long, n_tokens long, target_loss double, background_loss double, score double, "
    "closer_share double"
)


@dataclass(frozen=True)
class NgramSettings:
    """`order` is 2 or 3. Each order is smoothed with `prior` pseudocounts from the order below.

    The vocabulary has no size limit and includes every word seen at least twice in the target.
    Other words map to the unknown token. A positive `min_share` also sets a minimum relative
    frequency in the target. `block_bytes` and `shard_ngrams` affect task size, not results.
    """

    order: int = 2
    prior: float = 200.0
    min_share: float = 0.0
    block_bytes: int = 4 << 20
    shard_ngrams: int = 1 << 21

    def __post_init__(self):
        if self.order not in (2, 3) or self.min_share < 0:
            raise ValueError("order must be 2 or 3, and min_share not negative")


class CorpusStats(NamedTuple):
    """Corpus-wide statistics needed to score each block.

    `known` is the number of vocabulary words and `highest` is the maximum token id. `corpus`,
    `texts` and `unknown` are [target, background] counts of tokens, texts and unknown words.
    """

    known: int
    highest: int
    corpus: list[int]
    texts: list[int]
    unknown: list[int]


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    settings: NgramSettings = NgramSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, n_tokens, target_loss, background_loss, score, closer_share) per row of `docs`.

    Losses are in bits per token, and `score` is their difference: lower is closer to the target.
    `closer_share` is the fraction of tokens that the target model predicts better. Scoring is
    leave-one-out: a row's own counts are excluded, so being in the target gives no advantage.

    Texts are never truncated. Each ends in a boundary token, the only token of a null or empty
    text. A null `in_target` is treated as false. Integer ids may be null or duplicated. Duplicate
    rows contribute to each other's counts and get the same score. An empty target gives a uniform
    target model. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"),
        in_target.eqNullSafe(True).alias("in_target"),
        col(text_col).alias("text"),
    )
    blocks = _tokenize(texts, settings)
    stats = _collect_corpus_stats(blocks)

    shards = _get_num_shards(
        spark, stats.corpus[BACKGROUND] * (settings.order - 1), settings
    )
    build_requests = partial(
        _build_ngram_requests, settings.order, stats.highest, shards
    )
    requests = map_batches(
        blocks.select("block", "in_target", "tokens"), build_requests, _REQUEST_SCHEMA
    )
    totals = requests.groupBy("shard").applyInArrow(
        _resolve_ngram_counts, _RESPONSE_SCHEMA
    )

    def score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _score_block(stats, settings, shards, block, answers)

    by_block = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    scored = by_block.applyInArrow(score_block, _RESULT_SCHEMA)
    return scored.withColumnRenamed("id", id_col)


def _tokenize(texts: DataFrame, settings: NgramSettings) -> DataFrame:
    """Tokenize texts into blocks, each with the corpus-wide counts of its distinct tokens."""
    word_blocks = map_batches(
        texts, partial(_build_word_blocks, settings), _WORD_BLOCK_SCHEMA
    )
    # Materialize the blocks so that their ids stay stable across task retries.
    staged = write_intermediate(
        word_blocks.withColumn("block", monotonically_increasing_id())
    )
    n_words, n_target = staged.rows.agg(
        _sum_or_zero("n_words"), _sum_or_zero("n_target")
    ).first()
    min_count = max(_MIN_WORD_COUNT, settings.min_share * n_target)
    shards = _get_num_shards(texts.sparkSession, n_words, settings)

    def assign_token_ids(requests: pa.Table) -> pa.Table:
        return _assign_token_ids(min_count, shards, requests)

    requests = map_batches(
        staged.rows.drop("ids"), partial(_build_word_requests, shards), _REQUEST_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        assign_token_ids, _WORD_RESPONSE_SCHEMA
    )
    by_block = (
        staged.rows.drop("words").groupBy("block").cogroup(responses.groupBy("block"))
    )
    blocks = materialize(by_block.applyInArrow(_build_token_block, _TOKEN_BLOCK_SCHEMA))
    staged.release()
    return blocks


def _collect_corpus_stats(blocks: DataFrame) -> CorpusStats:
    count_pairs = (
        array(_sum_or_zero(col(name)[TARGET]), _sum_or_zero(col(name)[BACKGROUND]))
        for name in ("corpus", "texts", "unknown")
    )
    max_token_id = coalesce(F.max("highest"), lit(_UNKNOWN_TOKEN))
    return CorpusStats(
        *blocks.agg(_sum_or_zero("known"), max_token_id, *count_pairs).first()
    )


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _get_num_shards(spark: SparkSession, n_keys: int, settings: NgramSettings) -> int:
    return max(
        ceil(n_keys / settings.shard_ngrams),
        _SHARDS_PER_TASK * shuffle_partitions(spark),
    )


def _hash_words(texts: pa.Array) -> np.ndarray:
    """Return a flat array of word hashes with a boundary token after each text."""
    blocks = (Words(texts[rows]) for rows in iter_text_blocks(texts))
    return np.concatenate(
        [np.insert(w.hashes() | 1, w.offsets[1:], _BOUNDARY_TOKEN) for w in blocks]
    )


def _text_indices(tokens: np.ndarray) -> np.ndarray:
    return parent_indices(
        np.concatenate([[0], np.flatnonzero(tokens == _BOUNDARY_TOKEN) + 1])
    )


def _count_values(
    values: np.ndarray, in_target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their target and background counts."""
    distinct, background_counts = np.unique(values, return_counts=True)
    target_values, target_counts = np.unique(values[in_target], return_counts=True)
    counts = np.column_stack([np.zeros_like(background_counts), background_counts])
    counts[np.searchsorted(distinct, target_values), TARGET] = target_counts
    return distinct, counts


def _build_word_blocks(
    settings: NgramSettings, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of texts as sorted distinct word hashes and their indices."""
    for rows in iter_text_blocks(batch["text"], settings.block_bytes):
        hashes = _hash_words(batch["text"][rows])
        word_idx, words = pd.factorize(hashes, sort=True)
        offsets = [0, rows.stop - rows.start]
        yield pa.record_batch(
            {
                "ids": to_list_array(offsets, batch["id"][rows]),
                "in_target": to_list_array(offsets, batch["in_target"][rows]),
                "words": [compress_int64(words)],
                "places": [compress_int64(word_idx)],
                "n_words": [len(words)],
                "n_target": [
                    np.array(batch["in_target"][rows])[_text_indices(hashes)].sum()
                ],
            }
        )


def _build_word_requests(
    shards: int, blocks: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for block in blocks.to_pylist():
        words, word_idx = decompress_int64(block["words"]), decompress_int64(
            block["places"]
        )
        in_target = np.array(block["in_target"])[_text_indices(words[word_idx])]
        counts = [
            np.bincount(idx, minlength=len(words))
            for idx in (word_idx[in_target], word_idx)
        ]
        # Range-partition the hashes so that shard responses align with the block's sorted words.
        shard_ids = ((words >> 32) + (1 << 31)) * shards >> 32
        yield _build_shard_requests(
            block["block"], shard_ids, words, np.column_stack(counts)
        )


def _assign_token_ids(min_count: float, shards: int, requests: pa.Table) -> pa.Table:
    """Return the token ids and corpus-wide counts of the words in each request."""
    offsets, key_idx, words, counts = _aggregate_counts(requests)
    vocab_idx = np.flatnonzero(
        (counts[:, TARGET] >= min_count) & (words != _BOUNDARY_TOKEN)
    )
    # Interleave ids across shards, most frequent words first, because small ids compress best.
    vocab_idx = vocab_idx[
        np.lexsort((words[vocab_idx], -counts[vocab_idx, BACKGROUND]))
    ]
    tokens = np.where(words == _BOUNDARY_TOKEN, _BOUNDARY_TOKEN, _UNKNOWN_TOKEN)
    tokens[vocab_idx] = (
        _UNKNOWN_TOKEN
        + 1
        + requests["shard"][0].as_py()
        + shards * np.arange(len(vocab_idx))
    )
    # Report the shard's vocabulary size only in the first response to avoid double counting.
    vocab_sizes = np.where(np.arange(len(requests)) == 0, len(vocab_idx), 0)
    responses = _build_responses(requests, offsets, counts[key_idx])
    responses = responses.append_column(
        "tokens", encode_varints(offsets, tokens[key_idx])
    )
    return responses.append_column("known", pa.array(vocab_sizes))


def _build_token_block(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    (block,) = blocks.to_pylist()
    word_lookup = _unpack_responses(answers, "tokens", *_COUNT_COLUMNS)
    tokens = word_lookup[decompress_int64(block["places"]), 0]
    distinct, first_idx = np.unique(word_lookup[:, 0], return_index=True)
    tokens_by_model = (
        tokens[np.array(block["in_target"])[_text_indices(tokens)]],
        tokens,
    )
    row = {
        "tokens": compress_int64(tokens),
        "counts": compress_int64(word_lookup[first_idx, 1:].T),
        "known": answers["known"].to_numpy().sum(),
        "highest": distinct[-1],
        "corpus": [len(token_ids) for token_ids in tokens_by_model],
        "texts": [
            np.count_nonzero(token_ids == _BOUNDARY_TOKEN)
            for token_ids in tokens_by_model
        ],
        "unknown": [
            np.count_nonzero(token_ids == _UNKNOWN_TOKEN)
            for token_ids in tokens_by_model
        ],
    }
    passthrough_cols = {name: blocks[name] for name in ("block", "ids", "in_target")}
    return pa.table(passthrough_cols | {name: [value] for name, value in row.items()})


def _ngram_keys(tokens: np.ndarray, order: int, highest: int) -> np.ndarray:
    """Return keys of the n-grams ending at each token within its text, one row per order >= 2."""

    def extend_keys(keys: np.ndarray, next_tokens: np.ndarray) -> np.ndarray:
        # Offset by one so that trigram keys do not collide with bigram keys.
        if (highest + 2) ** order <= 2**_KEY_BITS:
            return (keys + 1) * (highest + 1) + next_tokens
        return mix64((keys + 1).view(np.uint64)).view(np.int64) + next_tokens

    previous = np.roll(tokens, 1)
    bigrams = extend_keys(previous, tokens)
    if order == 2:
        return bigrams[None]
    first_tokens = np.where(
        previous == _BOUNDARY_TOKEN, _BOUNDARY_TOKEN, np.roll(tokens, 2)
    )
    return np.stack([bigrams, extend_keys(extend_keys(first_tokens, previous), tokens)])


def _sort_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort distinct keys by shard, and the shard ids in that order."""
    shard_ids = (mix64(keys.view(np.uint64)) % shards).astype(
        np.min_scalar_type(shards)
    )
    sort_idx = np.argsort(shard_ids, kind="stable")
    return sort_idx, shard_ids[sort_idx]


def _build_ngram_requests(
    order: int, highest: int, shards: int, blocks: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for block in blocks.to_pylist():
        tokens = decompress_int64(block["tokens"])
        in_target = np.tile(
            np.array(block["in_target"])[_text_indices(tokens)], order - 1
        )
        keys, counts = _count_values(
            _ngram_keys(tokens, order, highest).ravel(), in_target
        )
        sort_idx, shard_ids = _sort_by_shard(keys, shards)
        yield _build_shard_requests(
            block["block"], shard_ids, keys[sort_idx], counts[sort_idx]
        )


def _build_shard_requests(
    block_id: int, shard_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build one request per shard that owns any of `keys`, which are sorted by shard and value."""
    distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
    offsets = sizes_to_offsets(sizes)
    # Delta-encode each request's sorted keys, since deltas take fewer bytes.
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    encoded = [encode_varints(offsets, values) for values in (deltas, *counts.T)]
    columns = [
        distinct_shards.astype(np.int64),
        np.full(len(distinct_shards), block_id),
        *encoded,
    ]
    return pa.record_batch(columns, names=["shard", "block", "steps", *_COUNT_COLUMNS])


def _aggregate_counts(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Return (request offsets, index of each requested key, distinct keys, summed counts)."""
    offsets, deltas = decode_varints(requests["steps"])
    prefix_sums = sizes_to_offsets(deltas)
    key_idx, keys = pd.factorize(
        prefix_sums[1:] - prefix_sums[offsets[parent_indices(offsets)]]
    )
    sums = [
        np.bincount(key_idx, decode_varints(requests[name])[1])
        for name in _COUNT_COLUMNS
    ]
    return offsets, key_idx, keys, np.column_stack(sums).astype(np.int64)


def _resolve_ngram_counts(requests: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of the n-grams in each request."""
    offsets, key_idx, _, counts = _aggregate_counts(requests)
    return _build_responses(requests, offsets, counts[key_idx])


def _build_responses(
    requests: pa.Table, offsets: np.ndarray, counts: np.ndarray
) -> pa.Table:
    encoded = {
        name: encode_varints(offsets, values)
        for name, values in zip(_COUNT_COLUMNS, counts.T)
    }
    return pa.table({"shard": requests["shard"], "block": requests["block"], **encoded})


def _unpack_responses(answers: pa.Table, *columns: str) -> np.ndarray:
    """Decode the given response columns into one row per key, in the block's request order."""
    sorted_responses = answers.sort_by("shard")
    return np.column_stack(
        [decode_varints(sorted_responses[name])[1] for name in columns]
    )


def _score_block(
    stats: CorpusStats,
    settings: NgramSettings,
    shards: int,
    blocks: pa.Table,
    totals: pa.Table,
) -> pa.Table:
    (block,) = blocks.to_pylist()
    tokens = decompress_int64(block["tokens"])
    text_idx = _text_indices(tokens)
    word_idx, distinct = pd.factorize(tokens, sort=True)
    word_counts = decompress_int64(block["counts"]).reshape(2, -1).T
    word_counts = np.where(
        distinct[:, None] == _UNKNOWN_TOKEN, stats.unknown, word_counts
    )
    ngrams = _ngram_keys(tokens, settings.order, stats.highest)
    keys, ngram_idx = np.unique(ngrams, return_inverse=True)
    counts = np.empty((len(keys), 2), np.int64)
    counts[_sort_by_shard(keys, shards)[0]] = _unpack_responses(totals, *_COUNT_COLUMNS)

    text_lengths = np.bincount(text_idx)
    lookups = [(word_counts, word_idx), *((counts, idx) for idx in ngram_idx)]
    own_counts = [_count_within_text(text_idx, idx) for _, idx in lookups]
    corpus_sizes = stats.corpus
    vocab_size = _UNKNOWN_TOKEN + 1 + stats.known
    losses = []
    for model, in_model in (
        (TARGET, np.array(block["in_target"])[text_idx]),
        (BACKGROUND, True),
    ):
        other_counts = [
            table[idx, model] - in_model * own
            for (table, idx), own in zip(lookups, own_counts)
        ]
        n_other_texts = stats.texts[model] - in_model
        # Scale the priors by corpus size so that the larger model is not smoothed less.
        scale = (corpus_sizes[model] + 1) / (corpus_sizes[TARGET] + 1)
        n_other_tokens = corpus_sizes[model] - in_model * text_lengths[text_idx]
        probs = (other_counts[0] + scale) / (n_other_tokens + scale * vocab_size)
        for lower_order, higher_order in zip(other_counts, other_counts[1:]):
            context_counts = np.where(
                np.roll(tokens, 1) == _BOUNDARY_TOKEN,
                n_other_texts,
                np.roll(lower_order, 1),
            )
            probs = (higher_order + scale * settings.prior * probs) / (
                context_counts + scale * settings.prior
            )
        losses.append(-np.log2(probs))

    per_token = {
        "target_loss": losses[TARGET],
        "background_loss": losses[BACKGROUND],
        "score": losses[TARGET] - losses[BACKGROUND],
        "closer_share": losses[TARGET] < losses[BACKGROUND],
    }
    means = {
        name: np.bincount(text_idx, values) / text_lengths
        for name, values in per_token.items()
    }
    return pa.table(
        {"id": pa.array(block["ids"], pa.int64()), "n_tokens": text_lengths, **means}
    )


def _count_within_text(text_idx: np.ndarray, key_idx: np.ndarray) -> np.ndarray:
    """Count how often the key at each position occurs within the same text."""
    pair_idx, _ = pd.factorize(text_idx * (key_idx.max() + 1) + key_idx)
    return np.bincount(pair_idx)[pair_idx]
