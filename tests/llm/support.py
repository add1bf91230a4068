"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "id",
    "key",
    "row",
    "rank",
    "score",
    "spans",
    "code",
    "table",
    "words",
    "a.b",
)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark, texts, num_partitions: int = 3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def with_clashing_columns(df):
    """Add string columns, all set to `mine`, whose names collide with internal operator columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in _CLASHING_COLUMNS))


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
