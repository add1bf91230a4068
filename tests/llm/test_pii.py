"""Test PII detection: base spans against reference regexes, and model-detected spans on unseen text.

All addresses, numbers and credentials in this module are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from snapledger.llm import jobs
from snapledger.llm.boosting import (
    fit_trees,
    fit_platt_scaling,
    find_precision_threshold,
)
from snapledger.llm.pii import (
    detect_pii,
    fit_detector,
    redact,
    span_digest,
    standard_detector,
)
from snapledger.llm.pii_examples import ANNOTATED_SCHEMA, generate_annotated_examples
from snapledger.llm.training import sigmoid
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    table,
    with_clashing_columns,
)
from tests.support import get_query_plan


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_base_spans(row, text: str):
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
    ]
    expected_spans = sum(spans_by_kind, [])
    assert row[1:6] == (
        *map(len, spans_by_kind),
        hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
    )
    assert [
        span for span in row.spans.split(",") if span in expected_spans
    ] == expected_spans


@pytest.fixture(scope="module")
def detector(spark):
    return standard_detector(spark)


def redact_texts(spark, detector, texts) -> list[str | None]:
    rows_by_id = collect_by_id(redact(documents(spark, texts), detector))
    return [rows_by_id[doc_id].text for doc_id in range(len(texts))]


def test_base_spans_match_reference_on_random_fragments(spark, detector):
    fragments = [
        "a@b.co",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "1.2.3.4",
        "0255",
        "256",
        "😀",
        "é",
        "(0)",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
        "\n",
        "x",
        "0000000000001.1.1.1",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    detected_df = detect_pii(documents(spark, texts), detector)
    for row in detected_df.select("doc_id", *span_digest(col("spans"))).collect():
        assert_base_spans(row, texts[row.doc_id])


def test_base_spans_match_reference_on_sample_corpus(spark, small):
    rows_by_id = collect_by_id(jobs.personal_data(spark, small))
    for row in table(small, "documents"):
        assert_base_spans(rows_by_id[row["doc_id"]], row["text"])


def test_model_detects_additional_spans_from_format_and_context(spark, detector):
    pii_cases = {
        "Please call 2025550143 tonight.": "Please call [PHONE] tonight.",
        "Ring (202) 555-0143 now": "Ring [PHONE] now",
        "It is jo [at] example [dot] org, thanks": "It is [EMAIL], thanks",
        "Her SSN is 078-05-1120.": "Her SSN is [NATIONAL_ID].",
        "He was born on 1984-03-09 in Lyon": "He was born on [BIRTH_DATE] in Lyon",
        "Pay to DE89 3704 0044 0532 0130 00 today": "Pay to [BANK_ACCOUNT] today",
        "use password=7c1e09aa41f3b2d655 there": "use password=[SECRET] there",
        "from 2001:db8::8a2e today": "from [IP] today",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped.",
        "It was published 1984-03-09 in Lyon",
        "see commit 7c1e09aa41f3b2d6557c1e09aa41f3b2d655abcd for more",
        "Licensed under the Apache License, Version 2.0.",
        "Note: nothing happened at 12:30:15 in 1990-2005.",
    ]
    assert redact_texts(spark, detector, [*pii_cases, *non_pii_texts]) == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_annotated_examples(spark, 1500, seed=1)
    rows = detect_pii(
        held_out_df.withColumnRenamed("spans", "truth"), detector
    ).collect()
    labels, predictions = np.array(
        [(bool(row.truth), bool(row.spans)) for row in rows]
    ).T
    assert predictions[labels].mean() > 0.93
    assert labels[predictions].mean() > 0.95


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, detector):
    cases = {
        "😀 a@b.co\ufeff and 10.0.0.1": "😀 [EMAIL]\ufeff and [IP]",
        "root@10.0.0.1 left": "[EMAIL] left",
        "+44 20 7946 0958@mail.example!": "[PHONE]!",
    }
    assert redact_texts(spark, detector, list(cases)) == list(cases.values())


def test_handles_long_texts_and_repeated_patterns(spark, detector):
    prefixes = [
        "1" * 200_000,
        "1 " * 100_000,
        "1." * 100_000,
        "a" * 200_000,
        "a@" * 100_000,
    ]
    texts = [f"{prefix} é a@b.co" for prefix in prefixes] + [
        "é a@b.co " * 20_000,
        "a@b" + ".c" * 100_000,
    ]
    *prefixed_texts, many_emails, long_email = redact_texts(spark, detector, texts)
    assert all(text.endswith(" é [EMAIL]") for text in prefixed_texts)
    assert (many_emails, long_email) == ("é [EMAIL] " * 20_000, "[EMAIL]")


def test_handles_edge_case_rows_and_column_name_collisions(spark, detector):
    rows = [(1, None), (2, ""), (None, "a@b.co"), (None, "a@b.co")]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    spans = [row.spans for row in detect_pii(docs_df, detector).collect()]
    assert spans == [[], [], [("email", 0, 6, True, 1.0)], [("email", 0, 6, True, 1.0)]]
    redacted_df = redact(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert redact(docs_df.limit(0), detector).collect() == []


def test_untrained_detector_finds_base_spans_only(spark):
    untrained_detector = fit_detector(spark.createDataFrame([], ANNOTATED_SCHEMA))
    assert redact_texts(spark, untrained_detector, ["call 2025550143, a@b.co"]) == [
        "call 2025550143, [EMAIL]"
    ]


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, detector, tiny):
    plan = get_query_plan(
        redact(spark.read.parquet(f"{tiny}/documents.parquet"), detector)
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 2] > 0)
    trees = fit_trees(features, labels, 20, 3, 0.3)
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    spark_margins = [
        margin
        for (margin,) in features_df.select(trees.margin(col("features"))).collect()
    ]
    assert ((trees.margins(features) > 0) == labels).all()
    assert spark_margins == pytest.approx(trees.margins(features))


def test_platt_scaling_recovers_parameters_and_threshold_meets_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    probs = sigmoid(0.5 * margins - 1)
    labels = rng.random(len(margins)) < probs
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)
    assert (
        0.95
        <= labels[probs >= find_precision_threshold(probs, labels, 0.95, 0.1)].mean()
        < 0.96
    )
