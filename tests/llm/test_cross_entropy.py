"""Test cross-entropy difference scores against leave-one-out reference n-gram models."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from snapledger.llm import arrays, cross_entropy, jobs
from snapledger.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tests.llm.support import collect_by_id, generate_text, table, with_clashing_columns

ROW_SCHEMA = "doc_id bigint, text string, good boolean"


def expected_losses(rows, settings: NgramSettings):
    texts = [
        [*re.findall(r"[^\W_]+", (text or "").lower()), "</s>"] for _, text, _ in rows
    ]
    target_counts = Counter(
        word for words, row in zip(texts, rows) if row[2] for word in words
    )
    min_count = max(2, settings.min_share * target_counts.total())
    vocabulary = {
        word for word, count in target_counts.items() if count >= min_count
    } | {"</s>", "<unk>"}
    texts = [
        [word if word in vocabulary else "<unk>" for word in words] for words in texts
    ]

    def ngrams(words, n):
        padded = ["</s>"] * (n - 1) + words
        return [tuple(padded[i : i + n]) for i in range(len(words))]

    def compute_loss(held_out: int, corpus: list[int]) -> float:
        scale = (sum(len(texts[i]) for i in corpus) + 1) / (target_counts.total() + 1)
        probs = np.full(len(texts[held_out]), 1 / len(vocabulary))
        for n in range(1, settings.order + 1):
            ngram_counts = Counter(
                gram for i in corpus if i != held_out for gram in ngrams(texts[i], n)
            )
            context_counts = Counter(gram[:-1] for gram in ngram_counts.elements())
            prior = scale * (settings.prior if n > 1 else len(vocabulary))
            for position, gram in enumerate(ngrams(texts[held_out], n)):
                smoothed = ngram_counts[gram] + prior * probs[position]
                probs[position] = smoothed / (context_counts[gram[:-1]] + prior)
        return -np.log2(probs).mean()

    all_indices = list(range(len(rows)))
    target_indices = [i for i in all_indices if rows[i][2]]
    return [
        (len(texts[i]), compute_loss(i, target_indices), compute_loss(i, all_indices))
        for i in all_indices
    ]


@pytest.mark.parametrize(
    "settings",
    [
        NgramSettings(),
        NgramSettings(3, 5.0, min_share=0.004, block_bytes=900, shard_ngrams=50),
    ],
)
def test_scores_match_leave_one_out_reference(spark, settings):
    rows = [
        (seed, f"{generate_text(seed % 25, 40)}, {generate_text(seed)}", seed % 3 == 0)
        for seed in range(40)
    ]
    rows += [
        (40, None, True),
        (41, "", None),
        (42, "One!", False),
        (43, rows[0][1], None),
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, ROW_SCHEMA))
    scored = collect_by_id(cross_entropy_difference(docs_df, col("good"), settings))
    for (doc_id, _, _), (n_tokens, target_loss, background_loss) in zip(
        rows, expected_losses(rows, settings)
    ):
        expected = n_tokens, target_loss, background_loss, target_loss - background_loss
        assert scored[doc_id][1:5] == pytest.approx(expected)


def test_vocabulary_includes_word_seen_twice_in_large_target_corpus(spark):
    rows = [(0, "ha " * 2_200_000, True), (1, "twice once twice", True)]
    rows += [(2, "twice", False), (3, "once", False), (4, "never", False)]
    scored = collect_by_id(
        cross_entropy_difference(spark.createDataFrame(rows, ROW_SCHEMA), col("good"))
    )
    assert scored[2].target_loss < scored[4].target_loss
    assert scored[3][1:] == scored[4][1:]


@pytest.mark.parametrize("order", [2, 3])
def test_ngram_keys_do_not_collide_for_large_vocabularies(order):
    for max_id in (2**21 - 2, 2**21, 2**32, 2**40):
        tokens = np.random.default_rng(0).choice(
            [1, 2, max_id // 2, max_id - 1, max_id], 5000
        )
        keys = cross_entropy._ngram_keys(tokens, order, max_id)
        assert len(np.unique(keys)) == sum(5**n for n in range(2, order + 1))


def test_varints_round_trip_at_every_bit_width():
    values = [
        0,
        -1,
        -(2**63),
        *(2**bits - delta for bits in range(63) for delta in (0, 1)),
    ]
    offsets = [0, 1, 1, 40, len(values)]
    decoded = arrays.decode_varints(
        arrays.encode_varints(np.array(offsets), np.array(values))
    )
    assert [part.tolist() for part in decoded] == [offsets, values]


def test_high_quality_documents_have_lower_mean_score(spark, small):
    scored = collect_by_id(jobs.quality_likeness(spark, small))
    low_quality_scores, high_quality_scores = (
        [
            scored[row["doc_id"]].score
            for row in table(small, "labels")
            if row["quality"] == quality
        ]
        for quality in (0, 1)
    )
    assert len(scored) == len(table(small, "documents"))
    assert np.mean(high_quality_scores) < np.mean(low_quality_scores)


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    rows = [
        (1, generate_text(1, 200_000), True),
        (None, generate_text(2), False),
        (None, generate_text(2), False),
    ]
    result_df = cross_entropy_difference(
        spark.createDataFrame(rows, ROW_SCHEMA), col("good")
    )
    first, second, long_doc = result_df.orderBy("doc_id").collect()
    assert first == second and first.doc_id is None
    assert long_doc.n_tokens == 200_001 and math.isfinite(long_doc.score)


def test_handles_empty_target_corpus_and_empty_input(spark):
    docs_df = spark.createDataFrame([(1, generate_text(1), False)], ROW_SCHEMA)
    assert cross_entropy_difference(
        docs_df, col("good")
    ).first().target_loss == pytest.approx(1)
    assert cross_entropy_difference(docs_df.limit(0), col("good")).collect() == []
