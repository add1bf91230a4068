"""Test BPE-dropout against SentencePiece and heap-based merging, and verify exact round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.errors import MissingSettings
from snapledger.llm import jobs, merges, pieces
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a   b ",
    "tab\there\r\n",
    "<s>",
    "\0",
    "😀梦ﬁ①",
    "a" * 300,
    " " * 200,
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def original():
    path = os.path.join(os.environ[pieces.TOKENIZER_DIR_ENV_VAR], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_texts(vocabulary, texts, dropout):
    keys = np.arange(len(texts)) << 40
    return vocabulary.encode(pa.array(texts, pa.string()), keys, dropout)


def test_token_ids_match_sentencepiece_without_dropout(vocabulary, original, tiny):
    texts = EDGE_CASE_TEXTS + [row["text"] for row in table(tiny, "documents")]
    assert encode_texts(vocabulary, texts, 0).to_pylist() == original.encode(texts)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("▁ ab"), max_size=5), st.sampled_from([0, 0.1, 0.5, 1])
)
def test_every_segmentation_round_trips(vocabulary, texts, dropout):
    decoded = vocabulary.decode(encode_texts(vocabulary, texts, dropout)).to_pylist()
    assert decoded == [text.encode() for text in texts]


def test_batched_merging_matches_heap_based_merging(monkeypatch, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 2000), "internationalization " * 50]
    batched_ids = encode_texts(vocabulary, texts, 0.3)
    monkeypatch.setattr(merges, "_LONGEST_SHARED_RUN", 1)
    assert encode_texts(vocabulary, texts, 0.3) == batched_ids


def test_merge_candidates_are_skipped_at_dropout_rate(vocabulary):
    single_merge_words = ["a " * 20_000]
    for dropout in (0, 0.1, 0.6, 1):
        (ids,) = encode_texts(vocabulary, single_merge_words, dropout)
        assert len(ids) / 20_000 - 1 == pytest.approx(dropout, abs=0.01)


def test_segmentation_depends_on_seed_and_id_but_not_partitioning(spark, vocabulary):
    def encode_documents(seed, num_partitions):
        encoded_df = pieces.encode(
            documents(spark, [generate_text(1)] * 6, num_partitions),
            vocabulary,
            0.1,
            seed,
        )
        return {
            doc_id: tuple(row.token_ids)
            for doc_id, row in collect_by_id(encoded_df).items()
        }

    baseline = encode_documents(seed=1, num_partitions=1)
    assert baseline == encode_documents(seed=1, num_partitions=4)
    assert (
        len({*baseline.values(), *encode_documents(seed=2, num_partitions=1).values()})
        == 12
    )


def test_sentencepiece_decodes_encoded_sample_corpus(spark, original, tiny):
    encoded = collect_by_id(jobs.dropout_tokens(spark, tiny))
    for row in table(tiny, "documents"):
        assert original.decode(encoded[row["doc_id"]].token_ids) == row["text"]
        assert encoded[row["doc_id"]].round_trip


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary):
    texts = [None, "", "▁ ▁x", generate_text(1, 100_000), "ab" * 50_000]
    rows = [*enumerate(texts), (None, "same"), (None, "same")]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    encoded_df = pieces.encode(docs_df.selectExpr("*", "1 AS token_ids"), vocabulary)
    decoded = pieces.decode(encoded_df.drop("text"), vocabulary).collect()
    assert [(row.doc_id, row.text) for row in decoded] == rows
    assert [(row.token_ids, row.n_tokens) for row in decoded[:2]] == [
        (None, 0),
        ([], 0),
    ]
    assert all(row.round_trip and row.key == "mine" for row in decoded)
    assert decoded[-1] == decoded[-2]
    assert pieces.encode(docs_df.limit(0), vocabulary).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, vocabulary, original):
    id_sequences = [
        [1, *original.encode("hi"), 2],
        [None, -1, 10**6],
        [original.piece_to_id("<0xFF>")],
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_sequences], "token_ids array<int>"
    )
    decoded = [row.text for row in pieces.decode(tokens_df, vocabulary).collect()]
    assert decoded == ["hi", "\ufffd" * 3, "\ufffd"]


def test_unset_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv(pieces.TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(MissingSettings, match=pieces.TOKENIZER_DIR_ENV_VAR):
        pieces.load_vocabulary()
