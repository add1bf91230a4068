"""Test the language identification RNN: gradients, held-out accuracy and per-position labels."""

import numpy as np
import pytest

from snapledger.llm import jobs
from snapledger.llm.language import (
    TrainingSettings,
    split_into_windows,
    fit_language_model,
    identify_languages,
    label_language_spans,
)
from snapledger.llm.recurrent import PADDING_TOKEN, Network
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    generate_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def generate_reversed_prose(seed: int, num_words: int = 60) -> str:
    """Generate text in a second synthetic language that differs only in character order."""
    return generate_text(seed, num_words)[::-1]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(seed), "fw") for seed in range(100)] + [
        (None, "xx"),
        (generate_text(1), None),
    ]
    rows += [(generate_reversed_prose(seed), "bw") for seed in range(100, 200)] + [
        ("123", "xx")
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    return fit_language_model(docs_df, TrainingSettings(steps=150))


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(array.astype(float) for array in Network.untrained(3, 2, rng)))
    windows, _, _ = split_into_windows([b"\0\1\2\1", b"\2\0", b"\1"], 4)
    labels = np.array([0, 1, 1])

    def compute_loss() -> float:
        probs = network.probabilities(windows)[:, labels, np.arange(3)]
        return -np.log(probs[windows != PADDING_TOKEN]).mean()

    gradients = network.gradients(windows, labels)
    weight_gradient_pairs = [(network.inputs[:, :, :3], gradients.inputs[:, :, :3])]
    weight_gradient_pairs += zip(network[1:], gradients[1:])
    for weights, gradient in weight_gradient_pairs:
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )


def test_padding_does_not_affect_predictions():
    network = Network.untrained(4, 3, np.random.default_rng(0))
    unpadded, padded = (
        network.probabilities(split_into_windows([b"abc"], size)[0]) for size in (3, 9)
    )
    assert np.allclose(unpadded, padded[:3], atol=1e-6)


def test_held_out_accuracy_on_sample_corpus(spark, small):
    predicted = collect_by_id(jobs.languages(spark, small))
    held_out = [
        row for row in table(small, "documents") if predicted[row["doc_id"]].held_out
    ]
    assert (
        np.mean([predicted[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predicted.values())


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    mostly_reversed = f"{generate_text(1, 20_000)} {generate_reversed_prose(2, 80_000)}"
    texts = [
        None,
        "",
        "12 + 3 😀",
        mostly_reversed,
        generate_text(300),
        generate_text(300),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame([(None, t) for t in texts], DOCUMENT_SCHEMA)
    )
    rows = identify_languages(docs_df, model).collect()
    assert model.languages == ("bw", "fw")
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "bw", "fw", "fw"]
    assert [row.score for row in rows] == pytest.approx([0, 0, 0, 0.8, 1, 1], abs=0.05)
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = type(model)(
        model.languages, Network(*map(np.zeros_like, model.network))
    )
    row = identify_languages(
        spark.createDataFrame([(0, "text")], DOCUMENT_SCHEMA), zero_weight_model
    ).first()
    assert (row.lang_pred, row.score) == ("bw", 0.5)


def test_every_position_is_labelled(spark, model):
    forward_text = generate_text(1, 100)
    reversed_text = generate_reversed_prose(2, 100)
    docs_df = spark.createDataFrame(
        [(0, None), (1, f"{forward_text} {reversed_text}"), (2, "")], DOCUMENT_SCHEMA
    )
    null_spans, mixed_spans, empty_spans = (
        r.lang_spans for r in label_language_spans(docs_df.coalesce(1), model).collect()
    )
    labels = np.array(
        [span.lang for span in mixed_spans for _ in range(span.start, span.end)]
    )
    assert null_spans == empty_spans == []
    assert (
        np.mean(
            labels == ["fw"] * len(forward_text) + ["bw"] * (len(reversed_text) + 1)
        )
        > 0.9
    )


@pytest.mark.parametrize("rows", [[], [("text", None)]])
def test_predicts_undetermined_without_labelled_training_data(spark, rows):
    untrained_model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    row = identify_languages(
        spark.createDataFrame([(0, "text")], DOCUMENT_SCHEMA), untrained_model
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
