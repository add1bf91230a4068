"""Test table contract validation, value normalization and rejection reasons."""

from datetime import date
from decimal import Decimal

import pytest

from snapledger import Field, Kind, TableContract
from snapledger.operators.conform import validate_wire_records
from snapledger.plans.refresh import refresh_table
from snapledger.plans.target import target_table
from snapledger.sources.json_records import scan_json
from snapledger.sources.tables import WIRE_COLUMNS
from tests.support import (
    collect_dicts,
    create_dataframe,
    read_table,
    record,
    make_transaction_row,
    collect_sorted_tuples,
)

ZERO_TOTAL_PRICE = {"total_price": Decimal("0.00")}


def check(spark, **overrides) -> dict:
    (validated_row,) = collect_dicts(
        validate_wire_records(
            create_dataframe(spark, [record(**overrides)], WIRE_COLUMNS)
        )
    )
    return validated_row


@pytest.mark.parametrize(
    ("sent", "stored"),
    [
        ({"total_price": 1e300}, {}),
        ({"transaction_id": "  T1 "}, {}),
        ({"transaction_date": " 3/2/2025"}, {}),
        ({"is_returned": None}, {}),
        ({"product_category": None}, {"product_category": ""}),
        ({"product_category": " \tx\n "}, {"product_category": "\tx\n"}),
        ({"product_id": "🎈" * 20}, {"product_id": "🎈" * 20}),
        ({"quantity": 0}, {"quantity": 0, **ZERO_TOTAL_PRICE}),
        ({"quantity": -1}, {"quantity": -1, "total_price": Decimal("-19.99")}),
        (
            {"price_per_unit": 1.115},
            {"price_per_unit": Decimal("1.12"), "total_price": Decimal("3.34")},
        ),
    ],
)
def test_valid_records_are_normalized(spark, sent, stored):
    validated_row = check(spark, **sent)
    assert (validated_row["faults"], validated_row["stored"]) == (
        "",
        make_transaction_row(**stored),
    )


@pytest.mark.parametrize(
    ("sent", "faults"),
    [
        ({"transaction_id": None}, "transaction_id:missing"),
        ({"transaction_id": " " * 30}, "transaction_id:missing"),
        ({"transaction_id": "K" * 21}, "transaction_id:too_long"),
        ({"user_id": None, "quantity": None}, "user_id:missing,quantity:missing"),
        ({"price_per_unit": None}, "price_per_unit:missing"),
        ({"price_per_unit": 5e7, "quantity": 2}, "total_price:out_of_range"),
        ({"price_per_unit": 1e9, "quantity": 0}, "price_per_unit:out_of_range"),
        (
            {"price_per_unit": float("nan")},
            "price_per_unit:out_of_range,total_price:out_of_range",
        ),
        ({"transaction_date": " "}, "transaction_date:missing"),
        ({"transaction_date": "2/30/2025"}, "transaction_date:bad_date"),
    ],
)
def test_validation_reports_all_invalid_fields(spark, sent, faults):
    assert check(spark, **sent)["faults"] == faults


def test_invalid_contract_definition_raises():
    with pytest.raises(ValueError, match="max_length"):
        Field("note", Kind.TEXT)
    with pytest.raises(ValueError, match="not a field"):
        TableContract("notes", key="id", fields=(Field("count", Kind.INTEGER),))


def test_load_pipeline_supports_custom_contract(spark, out_dir):
    visits_contract = TableContract(
        "visits",
        key="visit_no",
        fields=(Field("visit_no", Kind.INTEGER), Field("seen_on", Kind.DATE)),
        date_formats=("dd.MM.yyyy",),
    )
    visit_json = '{"visit_no": 1, "seen_on": "02.08.2025"}'
    bodies = [(1, visit_json), (2, f"[{visit_json}, {visit_json}]")]
    pages_df = create_dataframe(spark, bodies, "snapshot_id bigint, body string")
    validated_df = validate_wire_records(
        scan_json(pages_df, visits_contract), visits_contract
    )

    refresh_table(
        target_table(spark, out_dir, visits_contract),
        validated_df,
        f"{out_dir}/refused",
        visits_contract,
    )

    assert collect_sorted_tuples(read_table(spark, out_dir, "visits")) == [
        (1, date(2025, 8, 2))
    ]
    rejected_df = read_table(spark, out_dir, "refused")
    assert (
        collect_sorted_tuples(rejected_df, "snapshot_id", "faults")
        == [(2, "visit_no:repeated_key")] * 2
    )
