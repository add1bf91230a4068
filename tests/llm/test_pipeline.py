"""Test that pipeline stages apply in order and handle edge cases. All PII here is synthetic."""

import re
from pathlib import Path

import pytest

import corpus_pipeline
from snapledger.llm import __main__ as command_line
from snapledger.llm import jobs
from snapledger.llm.tables import DOCUMENTS
from tests.llm.support import collect_by_id, generate_text, table, with_clashing_columns


def test_pipeline_applies_all_stages(spark, small):
    docs = table(small, "documents")
    toxic_ids = {
        i
        for i, row in collect_by_id(jobs.toxicity_scores(spark, small)).items()
        if row.predicted
    }
    groups = collect_by_id(jobs.simhash_groups(spark, small))
    pii_by_id = collect_by_id(jobs.personal_data(spark, small))
    benchmark_texts = [row["text"].lower() for row in table(small, "benchmark")]
    canonical_docs = {}
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        if doc["doc_id"] not in toxic_ids:
            canonical_docs.setdefault(groups[doc["doc_id"]].component_id, doc)
    clean_docs = [
        doc
        for doc in canonical_docs.values()
        if not any(text in doc["text"].lower() for text in benchmark_texts)
    ]

    result = collect_by_id(corpus_pipeline.run(spark, small))
    assert (
        len(docs)
        > len(docs) - len(toxic_ids)
        > len(canonical_docs)
        > len(clean_docs)
        > 0.7 * len(docs)
    )
    assert result.keys() == {doc["doc_id"] for doc in clean_docs}
    for doc in clean_docs:
        row = result[doc["doc_id"]]
        assert row.round_trip and row.n_chars == len(row.text)
        spans = re.findall(r":(\d+):(\d+)", pii_by_id[doc["doc_id"]].spans)
        assert all(
            doc["text"][int(start) : int(end)] not in row.text for start, end in spans
        )
        assert (row.text == doc["text"]) == (not spans)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, small, name, stage):
    texts = [None, "", generate_text(1, 60_000), f"{generate_text(2)} a@b.co"]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (None, generate_text(3), "en", "web", 1)]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS.columns))
    result_df = stage(spark, docs_df, small)
    expected_ids = (
        [0, 2, 3, None] if name == "near_duplicates" else [0, 1, 2, 3, 3, None]
    )
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert name == "tokens" or result_df.columns == docs_df.columns
    assert sorted(((r.doc_id, r.score) for r in result_df.collect()), key=str) == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_pipeline_handles_empty_tables(spark, small, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{small}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_readme_example_runs(spark, tiny):
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.S)
    namespace = {"spark": spark, "folder": tiny}
    exec(example, namespace)
    assert 0 < namespace["clean"].count() < namespace["docs"].count()


def test_job_runs_from_cli(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["dropout_tokens", tiny, f"{tmp_path}/tokens.parquet"])
    assert len(table(str(tmp_path), "tokens")) == len(table(tiny, "documents"))
