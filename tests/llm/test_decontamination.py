"""Test the q-gram filter against brute-force alignment of every passage with every text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from snapledger import workspace
from snapledger.llm import jobs, qgrams
from snapledger.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from snapledger.llm.qgrams import MatchRule, PassageIndex
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def fold(text: str) -> str:
    return "".join(f"{word} " for word in re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passage: str, text: str) -> int:
    positions = np.arange(len(text) + 1)
    chars = np.array(list(text), str)
    costs = np.zeros_like(positions)
    for char in passage:
        best = np.r_[
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        ]
        costs = np.minimum.accumulate(best - positions) + positions
    return costs.min()


def brute_force_matches(texts, items, rule: MatchRule):
    for text_index, text in enumerate(map(fold, texts)):
        for item_index, item in enumerate(map(fold, items)):
            size = min(rule.window, len(item))
            starts = {*range(0, len(item) - size, rule.stride), len(item) - size}
            distances = [
                min_edit_distance(item[start : start + size], text) for start in starts
            ]
            within_budget = [
                distance for distance in distances if distance <= rule.edit_budget(size)
            ]
            if within_budget and size >= rule.min_chars:
                yield text_index, item_index, min(within_budget), len(
                    within_budget
                ) / len(starts)


def corrupt_text(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random character deletions, substitutions and insertions to create test data."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", f"x{text[position]}"])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 5, 0.2, 4, 12)])
@pytest.mark.parametrize("hits_per_step", [1 << 20, 7])
def test_qgram_filter_matches_brute_force(monkeypatch, rule, hits_per_step):
    monkeypatch.setattr(qgrams, "_HITS_PER_STEP", hits_per_step)
    rng = random.Random(0)
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([2, 6, 9, 13, 20, 30])
    ]
    items.append("ha " * 30)
    texts = [
        generate_text(100 + seed, rng.randrange(8))
        + corrupt_text(
            rng.choice(items[1:])[rng.randrange(4) :], rng.randrange(14), rng
        )
        + generate_text(200 + seed, rng.randrange(3))
        for seed in range(80)
    ]
    matches = PassageIndex(pa.array(items), rule).search(pa.array(texts))
    expected = list(brute_force_matches(texts, items, rule))
    assert 20 < len(expected) < 80
    assert list(matches.itertuples(index=False, name=None)) == expected


@pytest.mark.parametrize(
    "rule",
    [MatchRule(), MatchRule(error_rate=0), MatchRule(80, 8), MatchRule(300, 100)],
)
def test_consecutive_edits_match_within_budget_with_null_and_empty_texts(rule):
    items = [
        generate_text(1, 100)[: rule.window - 1],
        generate_text(2)[: rule.min_chars + 6],
    ]
    texts = [None, "", "?!"]
    for item in items:
        head = item[: len(item) // 2]
        tail = item[len(item) // 2 :]
        for num_edits in range(rule.edit_budget(rule.window) + 3):
            texts += [
                head + "x" * num_edits + tail,
                head + tail[num_edits:],
                head + "x" * num_edits + tail[num_edits:],
            ]
    matches = PassageIndex(pa.array(items), rule).search(pa.array(texts))
    expected = list(brute_force_matches([text or "" for text in texts], items, rule))
    assert max(edits for _, _, edits, _ in expected) == rule.edit_budget(rule.window)
    assert list(matches.itertuples(index=False, name=None)) == expected


def test_alignment_stops_early_when_edit_budget_is_exceeded():
    comparison_counts = []

    class CountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            comparison_counts.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    item = generate_text(1)[:63]
    index = PassageIndex(pa.array([item]), MatchRule())
    index.chars = index.chars.view(CountingArray)
    texts = [item, *(f"{item[:20]} {generate_text(seed)}" for seed in range(2, 100))]
    assert index.search(pa.array(texts))["text"].tolist() == [0]
    assert len(texts) < sum(comparison_counts) < 0.6 * len(item) * len(texts)


def test_matches_do_not_cross_document_boundaries():
    item = generate_text(1, 40)[:63]
    index = PassageIndex(pa.array([item]), MatchRule())
    assert index.search(pa.array([item[:32], item[32:]])).empty


def test_flags_contaminated_documents_in_sample_corpus(spark, small):
    items = [fold(row["text"]) for row in table(small, "benchmark")]
    texts = {row["doc_id"]: fold(row["text"]) for row in table(small, "documents")}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    report = collect_by_id(jobs.benchmark_contamination(spark, small))
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in report.items()} == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    item = generate_text(1, 30)
    reformatted = item.upper().replace(" ", "!!\n")
    items = [(8, item), (7, item), (7, item), (1, None), (2, ""), (3, "yes")]
    rows = [
        (0, None),
        (1, ""),
        (2, "yes"),
        (3, f"{generate_text(2, 300_000)} {item}"),
        (4, reformatted),
    ]
    rows += [
        (4, reformatted),
        (4, generate_text(3)),
        (None, item),
        (None, generate_text(4)),
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    benchmark_df = with_clashing_columns(spark.createDataFrame(items, ITEM_SCHEMA))

    clean = [(doc_id, False, 0, None, None, 0.0) for doc_id in (0, 1, 2, 4, None)]
    contaminated = [(doc_id, True, 2, 7, 0, 1.0) for doc_id in (3, 4, 4, None)]
    report = map(tuple, contamination_report(docs_df, benchmark_df).collect())
    assert sorted(report, key=str) == sorted(clean + contaminated, key=str)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert {row.text for row in clean_df.collect()} == {
        None,
        "",
        "yes",
        generate_text(3),
        generate_text(4),
    }


def test_large_benchmark_is_searched_in_blocks(spark):
    texts = [generate_text(seed) for seed in range(6)]
    benchmark_df = documents(spark, texts).withColumnRenamed("doc_id", "item_id")
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark_df, block_chars=700
    )
    assert sorted((row.doc_id, row.item_id) for row in matches_df.collect()) == [
        (i, i) for i in range(6)
    ]


def test_builds_indexes_on_executors_and_scans_corpus_once(spark, monkeypatch):
    texts = [generate_text(seed) for seed in range(6)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # This patch only affects the driver, since tasks run in separate worker processes.
    monkeypatch.setattr(
        PassageIndex, "__init__", lambda *_: pytest.fail("indexed outside a task")
    )
    docs_df = documents(spark, texts).mapInArrow(count_rows, DOCUMENT_SCHEMA)
    benchmark_df = spark.createDataFrame(list(enumerate(texts)), ITEM_SCHEMA)
    matches_df = find_benchmark_matches(docs_df, benchmark_df, block_chars=100)
    assert sorted(map(tuple, matches_df.collect())) == [
        (i, i, 0, 1.0) for i in range(6)
    ]
    assert rows_read.value == len(texts)


def test_supports_shared_directory_on_hadoop_filesystem(spark, monkeypatch, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.indexes.link./shared", tmp_path.as_uri())
    monkeypatch.setattr(workspace, "shared_folder", lambda _: "viewfs://indexes/shared")
    benchmark_df = spark.createDataFrame([(7, generate_text(1))], ITEM_SCHEMA)
    matches_df = find_benchmark_matches(
        documents(spark, [generate_text(0), generate_text(1)]), benchmark_df
    )
    assert list(map(tuple, matches_df.collect())) == [(1, 7, 0, 1.0)]


def test_handles_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, generate_text(1))], ITEM_SCHEMA)
    assert contamination_report(documents(spark, []), benchmark_df).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1)]), benchmark_df.limit(0)
        ).count()
        == 1
    )
