"""Generate small input tables with frequent edge-case values and duplicate keys.

All data is synthetic, including the deliberately malformed response bodies and files.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from snapledger.contract import TRANSACTIONS
from tests.support import (
    START_TIME,
    make_feed_response,
    make_snapshot_notifications,
    poll,
    record,
    make_transaction_row,
    staged,
)

NAN, INF = float("nan"), float("inf")
EDGE_CASE_LABELS = [
    *[
        "Toys",
        "toys",
        " Toys ",
        "TOYS",
        "To  ys",
        "\tToys",
        "Toys\xa0",
        "Café",
        "CAFÉ",
        "NULL",
        "",
    ],
    *[
        '24" wide',
        '"Old"',
        "a,b",
        "back\\",
        'a\\"b',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "#1",
    ],
    *[" ", "🎈" * 50, None],
]
VALID_VALUES = {
    "user_id": [1, 2, 3, 4, 5, -1, 2**31 - 1],
    "product_id": ["P1", "P2", "p2", " P3", "P4", "P5", "Ω", "🎈", "", None],
    "product_category": EDGE_CASE_LABELS,
    "quantity": [1, 1, 2, 3, 0, -1],
    "price_per_unit": [
        0.125,
        1.115,
        1.005,
        2.675,
        19.99,
        0.0,
        -0.0,
        -4.5,
        1e-9,
        33333333.33,
    ],
    "payment_method": EDGE_CASE_LABELS,
    "transaction_date": [
        "2025-03-30",
        " 2025-03-31 ",
        "4/1/2025",
        "04/02/2025",
        "4/4/2025",
    ],
    "shipping_country": ["Chile", "chile", None],
    "is_returned": [True, False, False, None],
    "total_price": [0.0, 19.99, 3.34, None],
}
INVALID_VALUES = {
    "transaction_id": [None, "", "  ", "K" * 21],
    "user_id": [None],
    "product_id": ["P" * 21],
    "product_category": ["c" * 101],
    "quantity": [None, -(2**31)],
    "price_per_unit": [None, NAN, INF, -INF, 99999999.995, 99999999.994, 1e9, 1e300],
    "payment_method": ["🎈" * 51],
    "transaction_date": [
        *[
            None,
            "",
            "2025",
            "2025-5-6",
            "5/6/25",
            "2/30/2025",
            "23/4/2025",
            "2025-03-30\n",
        ],
        *[
            "\t2025-03-30",
            "0000-01-01",
            "2025-03-30T10:00",
            "+2025-03-30",
            "٢٠٢٥-٠٣-٣٠",
        ],
    ],
    "shipping_country": ["s" * 51],
}
MISTYPED_VALUES = {
    "user_id": ["3", 2**31, 2.5, True],
    "quantity": [[1], {"quantity": 2}, "", 1.0],
    "price_per_unit": ["4.20", "NaN", False],
    "is_returned": ["true", 1],
    "product_id": [17, True, {"a": [1, "b"]}],
    "Quantity": [4],
    "": [None],
}
INVALID_TEXT_VALUES = {
    "user_id": ["", "two", "2147483648", "1 2", "\t1", "0x1F"],
    "quantity": ["2.5", "1e1", "+"],
    "price_per_unit": ["1.0E8", "Infinity", "NaN", "1d", "1,5", ".", "1e999"],
    "total_price": ["", "-99999999.995"],
}
MALFORMED_BODIES = [
    *["[null]", '"quota"', "<html>", "null"],
    *['[{"quantity": 1}, 2]', '[{"user_id":', "{'a': 1}"],
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "wire_transactions": _generate_wire_records(rng),
        "stored_transactions": _generate_sales(rng),
        "snapshot_manifests": make_snapshot_notifications(
            8, -3, 2, 2, 10, 7, 5, 11, 12
        ),
        "feed_responses": _generate_responses(rng),
        "staging_files": _generate_staged_files(rng),
        "roster_responses": _generate_polls(rng),
        "roster_fallback": [
            {"pos": pos, "craft": "Spare", "name": f"Stand-in {pos}"}
            for pos in (9, 2, 40)
        ],
    }


def _generate_records(
    rng: Random, count: int, bad_values: dict[str, list] | None
) -> list[dict]:
    """Generate valid records if `bad_values` is None; else mix in those and duplicate keys."""
    keys = range(60)
    skewed_keys = [*keys, *[0] * 30]
    key_ids = (
        rng.sample(keys, count)
        if bad_values is None
        else rng.choices(skewed_keys, k=count)
    )
    records = []
    for key_id in key_ids:
        key_rng = Random(key_id)
        fields = {name: key_rng.choice(values) for name, values in VALID_VALUES.items()}
        for pool in (VALID_VALUES, bad_values):
            if pool and rng.random() < 0.4:
                name = rng.choice(list(pool))
                fields[name] = rng.choice(pool[name])
        key = f"{'Tt'[key_id % 2]}{key_id // 2}"
        records.append(record(rng.choice([key, key, f" {key}  "])) | fields)
    return records


def _generate_wire_records(rng: Random) -> list[dict]:
    snapshots = {
        -3: _generate_records(rng, 120, INVALID_VALUES),
        2: _generate_records(rng, 45, None),
        4: [dict.fromkeys(TRANSACTIONS.names)] * 2,
        5: _generate_records(rng, 70, {}),
        8: _generate_records(rng, 50, None),
        10: _generate_records(rng, 55, None),
        12: _generate_records(rng, 300, INVALID_VALUES),
        20: _generate_records(rng, 30, None),
    }
    rows = [
        {"snapshot_id": snapshot_id}
        | {
            "fetched_at": START_TIME
            + timedelta(snapshot_id / 2, minutes=rng.randrange(900))
        }
        | fields
        for snapshot_id, records in snapshots.items()
        for fields in records
    ]
    rng.shuffle(rows)
    return [row | {"record_id": index - 5} for index, row in enumerate(rows)]


def _generate_sales(rng: Random) -> list[dict]:
    dates = [
        date(2025, 3, 31) - timedelta(days_ago)
        for days_ago in (0, 1, 6, 7, 30, 95, 96, 400)
    ]
    amounts = list(
        map(Decimal, ["19.99", "19.99", "19.99", "1.99", "199.91", "0", "-4.50"])
    )
    pools = VALID_VALUES | {
        "user_id": [*VALID_VALUES["user_id"], *range(10, 20), 1, 1, 1, 1, None],
        "product_category": [*EDGE_CASE_LABELS, *["Toys"] * 20, "c" * 101],
        "quantity": [*VALID_VALUES["quantity"], -(2**31), None],
        "price_per_unit": [*amounts, None],
        "payment_method": ["card", "card", "card", "Card", "", None],
        "transaction_date": [*dates, None],
        "total_price": [*amounts, Decimal("99999999.99"), None],
    }
    keys = (f"{'Tt'[key_id % 2]}{key_id // 2}" for key_id in range(20, 900))
    sales = [
        make_transaction_row(
            key, **{name: rng.choice(pool) for name, pool in pools.items()}
        )
        for key in keys
    ]
    duplicates = [
        rng.choice(sales[:20]) | {"transaction_id": f"D{index}"} for index in range(40)
    ]
    return sales + duplicates


def _generate_responses(rng: Random) -> list[dict]:
    json_safe_bad_values = {
        name: [value for value in values if value not in (NAN, INF, -INF)]
        for name, values in INVALID_VALUES.items()
    }

    def make_pages(count: int, bad_values: dict | None) -> list:
        first, second, *rest = _generate_records(rng, count, bad_values)
        return [
            first,
            f"\n {json.dumps([second])} trailing",
            json.dumps(rest, indent=1),
            [],
            " \n",
        ]

    bodies_by_snapshot = {
        1: make_pages(90, json_safe_bad_values),
        2: make_pages(40, None),
        3: make_pages(20, None) + MALFORMED_BODIES,
        4: make_pages(55, None),
        5: [None, "", []],
        6: make_pages(90, MISTYPED_VALUES)
        + ['[{"note": 1, "note": "x", "n": {"a": 1, "a": 2}}, {}]'],
        7: make_pages(30, {}),
        8: make_pages(10, None),
    }
    rows = [
        make_feed_response(0, None, 8, attempt, None, error="timed out")
        for attempt in (1, 2, 3)
    ]
    for snapshot_id, bodies in bodies_by_snapshot.items():
        for body in bodies:
            request_id = len(rows)
            attempts = rng.choice([[1], [1, 2], [1, 2, 3], [2, 5]])
            for attempt in attempts[:-1]:
                status = rng.choice([None, 400, 499, 500, 200])
                rows.append(
                    make_feed_response(
                        request_id, [record("stale")], snapshot_id, attempt, status
                    )
                )
            status = rng.choice([200, 399])
            rows.append(
                make_feed_response(request_id, body, snapshot_id, attempts[-1], status)
            )
    step = timedelta(minutes=5)
    timestamped_rows = [
        row | {"fetched_at": START_TIME + step * rng.randrange(7)} for row in rows
    ]
    return timestamped_rows + rng.choices(timestamped_rows, k=30)


def _generate_staged_files(rng: Random) -> list[dict]:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = any(char in text for char in '",\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def to_csv(records: list[dict], columns=TRANSACTIONS.names) -> str:
        columns = rng.sample([*columns, "extra"], len(columns) + 1)
        filled = (
            fields | {"total_price": fields["total_price"] or "+1.5e1"}
            for fields in records
        )
        lines = [
            columns,
            *([fields.get(name) for name in columns] for fields in filled),
        ]
        line_end = rng.choice(["\n", "\r\n", "\n\n"])
        return line_end.join(",".join(map(format_csv_field, line)) for line in lines)

    valid_records = _generate_records(rng, 50, None)
    contents = {
        1: [to_csv(_generate_records(rng, 20, None))],
        2: [
            to_csv(valid_records[:30]),
            to_csv(valid_records[30:]) + "\r\n",
            to_csv([]),
            "",
        ],
        3: [
            to_csv(_generate_records(rng, 90, INVALID_VALUES)),
            to_csv(_generate_records(rng, 90, INVALID_TEXT_VALUES))[:-9],
        ],
        4: [to_csv(valid_records, TRANSACTIONS.names[:-2] + ["total_price"])],
        5: [to_csv(valid_records[:2]), to_csv(valid_records[1:3])],
        6: ['user_id,user_id,quantity\n1,2,3,4\n1\n""\n,\n"a"b,"never closed\n1,2'],
        7: [to_csv([])],
    }
    files = (
        (snapshot_id, text) for snapshot_id, texts in contents.items() for text in texts
    )
    return [
        staged(file_id, text, snapshot_id)
        for file_id, (snapshot_id, text) in enumerate(files)
    ]


def _generate_polls(rng: Random) -> list[dict]:
    crafts = ("A", "bA", "")
    names = ("a", "ab", "1:a")
    people = [
        *({"craft": craft, "name": name} for craft in crafts for name in names),
        *[
            {"craft": "A", "name": " A 🎈", "duty": 1},
            {"name": "a"},
            {"craft": "A", "name": None},
        ],
        *[None, {"craft": "A", "name": ""}],
    ]
    invalid_bodies = [
        *[
            None,
            "",
            "<p>",
            "[]",
            '[{"number": 1, "people": []}]',
            '{"number": 1, "people": [',
        ],
        *[
            '{"number": 1, "people": []} x',
            {"number": "1", "people": []},
            {"number": 1},
        ],
        *[{"number": 2**31, "people": []}, {"number": 1.0, "people": []}],
        {"number": 1, "people": {}},
    ]
    rows = []
    for request_id in rng.sample(range(1000), 150):
        roster = rng.choices(people, k=rng.choice([0, 3, 9, 14]))
        if rng.random() < 0.1:
            roster.insert(0, rng.choice([5, "text", [1], json.dumps(people[0])]))
        body = {"people": roster, "number": len(roster) + rng.choice([0, 0, 1])}
        rows.append(
            poll(
                request_id,
                rng.choice(invalid_bodies) if rng.random() < 0.25 else body,
                source_id=rng.choice([1, 1, 1, 2, 3, request_id % 12]),
                status=rng.choice([200] * 8 + [304, 400, None]),
                fetched_at=START_TIME + timedelta(hours=7 * rng.randrange(30)),
            )
        )
    return rows + rng.choices(rows, k=20)
