"""Brute-force reference implementations used to verify job output."""

from collections import Counter, defaultdict
from itertools import combinations
from operator import itemgetter

from snapledger.crosscheck import load_sql
from tests.support import read_input_rows, run_sql


def extract_purchases(sales: list[dict]) -> list[tuple]:
    """Return (user_id, day, product_id) for sales where none of the three is null or empty."""
    purchases = (
        (row["user_id"], row["transaction_date"], row["product_id"]) for row in sales
    )
    return [
        purchase
        for purchase in purchases
        if None not in purchase and "" not in purchase
    ]


def frequent_pairs(purchases: list[tuple], min_buyers: int = 3) -> list[tuple]:
    """Return frequent product pairs as sorted (product_a, product_b, buyers, baskets, lift)."""
    baskets = defaultdict(set)
    buyers_by_pair = defaultdict(list)
    for user_id, day, product in purchases:
        baskets[user_id, day].add(product)
    for (user_id, _), products in baskets.items():
        for pair in combinations(sorted(products), 2):
            buyers_by_pair[pair].append(user_id)
    support = Counter(product for products in baskets.values() for product in products)
    return sorted(
        (
            a,
            b,
            len(set(users)),
            len(users),
            len(users) * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), users in buyers_by_pair.items()
        if len(set(users)) >= min_buyers
    )


def build_adjacency(edges: list[tuple]) -> dict:
    adjacency = defaultdict(set)
    for a, b, *_ in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = build_adjacency(edges)
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


def page_rank(edges: list[tuple], iterations: int = 20) -> dict:
    adjacency = build_adjacency(edges)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contribs = {
            node: score / len(adjacency[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(contribs[neighbour] for neighbour in neighbours)
            for node, neighbours in adjacency.items()
        }
    return scores


def simulate_file_inserts(input_dir: str) -> list[tuple]:
    """Return the expected log of inserting staged files in order, validating records in DuckDB."""
    records_by_file = defaultdict(list)
    for row in run_sql(load_sql("checked_text"), input_dir).to_pylist():
        records_by_file[row["file_id"]].append(row)
    stored_keys = {
        row["transaction_id"]
        for row in read_input_rows(input_dir, "stored_transactions")
    }
    log_entries = []
    files = read_input_rows(input_dir, "staging_files")
    for file in sorted(files, key=itemgetter("written_at", "file_id")):
        records = records_by_file[file["file_id"]]
        keys = {row["transaction_id"] for row in records}
        invalid_count = sum(not row["valid"] for row in records)
        rejection_reasons = {
            "empty": not records,
            "invalid_record": invalid_count,
            "repeated_key": len(keys) < len(records),
            "known_key": keys & stored_keys,
        }
        outcome = next(filter(rejection_reasons.get, rejection_reasons), "inserted")
        stored_keys |= keys if outcome == "inserted" else set()
        log_entries.append(
            (file["file_id"], outcome, len(records), invalid_count, len(stored_keys))
        )
    return sorted(log_entries)
