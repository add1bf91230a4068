"""Test license detection against dense TF-IDF, and license inheritance in a synthetic repository."""

import math
import re
import textwrap
from collections import Counter

import pytest

from snapledger.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from snapledger.llm.licenses import (
    UNRECOGNISED,
    scan_licenses,
    compute_template_similarity,
)
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import get_query_plan, plans_written

FILE = "doc_id bigint, repo string, path string, text string"
LONGEST_TEMPLATES = dict(
    sorted(standard_templates(), key=lambda template: len(template[1]))
)
MIT_FILE = f"MIT License\n\nCopyright (c) 2020 Nobody\n\n{textwrap.fill(LONGEST_TEMPLATES['MIT'])}\n"


def make_file_with_license_header(spdx_id: str) -> str:
    header = textwrap.indent(textwrap.fill(LONGEST_TEMPLATES[spdx_id]), "# ")
    return f"# Copyright 2021 Nobody. All rights reserved.\n#\n{header}\n\n{generate_text(1, 300)}"


def scan(spark, files) -> list:
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    result_df = scan_licenses(with_clashing_columns(spark.createDataFrame(rows, FILE)))
    return [
        (r.license, r.origin, r.license_path)
        for r in result_df.orderBy("doc_id").collect()
    ]


def test_cosine_similarity_matches_dense_tfidf(spark):
    corpus = [generate_text(seed, 80) for seed in range(30)]
    templates = [(f"T{seed}", generate_text(seed, 50)) for seed in (1, 2, 77)]
    doc_freq = Counter(term for text in corpus for term in set(text.split()))

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(31 / (1 + doc_freq[term])))
            for term, count in Counter(text.split()).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    texts_df = spark.createDataFrame(
        [(f"k{i}", t) for i, t in enumerate(corpus)], ["key", "text"]
    )
    similarities = {
        row[:2]: row.cosine
        for row in compute_template_similarity(texts_df, texts_df, templates).collect()
    }
    for doc_index, doc_vector in enumerate(map(compute_tfidf, corpus)):
        for name, template_text in templates:
            expected = sum(
                weight * doc_vector[term]
                for term, weight in compute_tfidf(template_text).items()
            )
            assert similarities.get((f"k{doc_index}", name), 0) == pytest.approx(
                expected, abs=1e-8
            )


def test_distinguishes_similar_licenses(spark):
    names = sorted(LONGEST_TEMPLATES.keys() - {ALL_RIGHTS_RESERVED})
    results = scan(
        spark,
        [("r", f"{name}.py", make_file_with_license_header(name)) for name in names],
    )
    assert [license for license, _, _ in results] == names


def test_files_inherit_from_nearest_license_file(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    code = generate_text(2)
    expected = {
        ("a", "LICENSE", MIT_FILE): ("MIT", "license_file", "LICENSE"),
        ("a", "main.py", code): ("MIT", "inherited", "LICENSE"),
        ("a", "./x//y/z/deep.py", code): ("MIT", "inherited", "LICENSE"),
        ("a", "lib/COPYING.txt", apache): (
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("a", "lib/sub/one.py", code): ("Apache-2.0", "inherited", "lib/COPYING.txt"),
        ("a", "library/two.py", code): ("MIT", "inherited", "LICENSE"),
        ("a", "lib/own.py", make_file_with_license_header("GPL-3.0")): (
            "GPL-3.0",
            "header",
            "lib/own.py",
        ),
        ("a", "odd/LICENSE", "Ask us first."): (
            UNRECOGNISED,
            "license_file",
            "odd/LICENSE",
        ),
        ("a", "odd/three.py", code): (UNRECOGNISED, "inherited", "odd/LICENSE"),
        ("b", "license.py", "I lost my driving license last week."): (
            None,
            "none",
            None,
        ),
        ("b", "mine.txt", f"{code}\nAll rights reserved."): (
            ALL_RIGHTS_RESERVED,
            "header",
            "mine.txt",
        ),
        ("c", "LICENSE-B", apache): ("Apache-2.0", "license_file", "LICENSE-B"),
        ("c", "LICENSE-A", apache): ("Apache-2.0", "license_file", "LICENSE-A"),
        ("c", "tie.py", code): ("Apache-2.0", "inherited", "LICENSE-A"),
    }
    assert scan(spark, expected) == list(expected.values())


def test_handles_edge_case_rows(spark):
    text_with_trailing_notice = (
        generate_text(1, 100_000).replace("ba ", "\n")
        + "\nReleased under the ISC License."
    )
    expected = {
        ("a", "LICENSE", MIT_FILE): ("MIT", "license_file", "LICENSE"),
        ("a", "null.txt", None): ("MIT", "inherited", "LICENSE"),
        ("a", "", ""): ("MIT", "inherited", "LICENSE"),
        ("b", "LICENSE", None): (UNRECOGNISED, "license_file", "LICENSE"),
        ("b", "COPYING", ""): (UNRECOGNISED, "license_file", "COPYING"),
        ("a", None, "text"): (None, "none", None),
        (None, "LICENSE", MIT_FILE): ("MIT", "license_file", "LICENSE"),
        (None, "orphan.txt", "text"): (None, "none", None),
        ("a", "long.txt", text_with_trailing_notice): ("ISC", "header", "long.txt"),
    }
    assert scan(spark, expected) == list(expected.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, "a", "LICENSE", MIT_FILE), (None, "a", "x", "")]
    files_df = spark.createDataFrame(rows * 2, FILE)
    assert [row.license for row in scan_licenses(files_df).collect()] == ["MIT"] * 4
    assert scan_licenses(files_df.limit(0)).collect() == []


def test_detects_license_notices_in_sample_corpus(spark, small):
    docs_df = spark.read.parquet(f"{small}/documents.parquet")
    files_df = docs_df.selectExpr(
        "doc_id", "source AS repo", "concat(doc_id, '.txt') AS path", "text"
    )
    with plans_written() as plans:
        licenses_df = scan_licenses(files_df)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", "".join([*plans, get_query_plan(licenses_df)])
    )
    detected_ids = {
        row.doc_id for row in licenses_df.where("origin = 'header'").collect()
    }
    notice_pattern = re.compile("license|rights reserved", re.I)
    assert (
        detected_ids
        == {row.doc_id for row in docs_df.collect() if notice_pattern.search(row.text)}
        != set()
    )
