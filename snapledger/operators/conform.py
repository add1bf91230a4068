"""Convert records to the storage schema and validate them against the target table's contract.

Both validators keep the input columns and add two more:

- `stored`, a struct of the fields in their storage types, with null where conversion fails;
- `faults`, such as "quantity:missing,transaction_date:bad_date"; '' for a valid record.

They are plain column expressions, so they need no shuffle and work on streaming DataFrames.
"""

from collections.abc import Mapping
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, struct, trim

from snapledger.contract import TRANSACTIONS, Field, Kind, TableContract
from snapledger.functions.dates import parse_date
from snapledger.functions.hints import evaluate_once
from snapledger.functions.numbers import (
    fits_money,
    line_total,
    parse_double,
    parse_int,
    to_money,
)
from snapledger.functions.text import (
    first_matching_name,
    is_too_long,
    concat_matching_names,
    parse_flag,
    trim_to_null,
)


class _Conversion(NamedTuple):
    value: Column
    faults: Mapping[str, Column]


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces, but no other whitespace, from every string column."""
    return df.withColumns(
        {name: trim(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def recompute_totals(
    records: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Overwrite each derived amount of wire records with the rounded product of its factors."""
    return records.withColumns(
        {
            field.name: line_total(*map(col, field.product_of))
            for field in contract.fields
            if field.product_of
        }
    )


def validate_wire_records(
    records: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Validate wire-format records. Totals are recomputed before either amount is rounded."""
    return _validate_records(records, contract, from_text=False)


def validate_text_records(
    records: DataFrame, contract: TableContract = TRANSACTIONS
) -> DataFrame:
    """Validate CSV records, where null means an absent field. Totals are not recomputed."""
    return _validate_records(records, contract, from_text=True)


def length_violations(contract: TableContract = TRANSACTIONS) -> Column:
    """Return the maximum-length `faults` of a row in the storage schema, or '' if it has none."""
    bounded_fields = (field for field in contract.fields if field.max_length)
    return concat_matching_names(
        {f"{f.name}:too_long": length(f.name) > f.max_length for f in bounded_fields}
    )


def is_valid() -> Column:
    """Return a predicate that is true for records with no validation errors."""
    return col("faults") == ""


def select_valid_rows(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return valid records in the storage schema, followed by `passthrough_columns`."""
    return validated.filter(is_valid()).select("stored.*", *passthrough_columns)


def invalid_records(validated: DataFrame) -> DataFrame:
    """Return invalid records with their original columns and `faults`."""
    records = validated.drop("stored").withColumn(
        "faults", evaluate_once(col("faults"))
    )
    return records.filter(~is_valid())


def _validate_records(
    records: DataFrame, contract: TableContract, from_text: bool
) -> DataFrame:
    parsed = _with_parsed(records, contract, from_text)
    return parsed.withColumns(_build_validation_columns(contract, from_text)).drop(
        "_parsed"
    )


def _with_parsed(
    records: DataFrame, contract: TableContract, from_text: bool
) -> DataFrame:
    """Add `_parsed`, a struct of dates and numbers parsed from strings, null where parsing fails.

    Both `stored` and `faults` need these values. Parsing them at each use would also generate code
    that exceeds the JVM's compilation size limit.
    """
    parsers = {Kind.DATE: partial(parse_date, formats=contract.date_formats)}
    if from_text:
        parsers |= {Kind.INTEGER: parse_int, Kind.MONEY: parse_double}
    fields = {
        f"_{field.name}": field for field in contract.fields if field.kind in parsers
    }
    if not fields:
        return records
    trimmed = records.withColumns(
        {temp_name: trim(field.name) for temp_name, field in fields.items()}
    )
    parsed = (
        parsers[field.kind](col(temp_name)).alias(field.name)
        for temp_name, field in fields.items()
    )
    return trimmed.withColumn("_parsed", evaluate_once(struct(*parsed))).drop(*fields)


@cache
def _build_validation_columns(
    contract: TableContract, from_text: bool
) -> dict[str, Column]:
    """Build the `stored` and `faults` expressions.

    Cached because they take hundreds of JVM calls to build and are needed for every micro-batch.
    """
    convert = _convert_text_field if from_text else _convert_wire_field
    values, faults = [], []
    for field in contract.fields:
        value, checks = convert(field, contract)
        values.append(value.alias(field.name))
        if checks:
            named_checks = {
                f"{field.name}:{reason}": condition
                for reason, condition in checks.items()
            }
            faults.append(first_matching_name(named_checks))
    return {"stored": struct(*values), "faults": concat_ws(",", *faults)}


def _convert_wire_field(field: Field, contract: TableContract) -> _Conversion:
    raw_value = col(field.name)
    match field.kind:
        case Kind.TEXT:
            return _convert_string(raw_value, field, contract)
        case Kind.DATE:
            return _parsed(field, "bad_date")
        case Kind.FLAG:
            return _Conversion(coalesce(raw_value, lit(False)), {})
        case Kind.INTEGER:
            return _Conversion(raw_value, {"missing": raw_value.isNull()})
        case Kind.MONEY if field.product_of:
            price, quantity = map(col, field.product_of)
            return _convert_money(price * quantity, {})
        case Kind.MONEY:
            return _convert_money(raw_value, {"missing": raw_value.isNull()})


def _convert_text_field(field: Field, contract: TableContract) -> _Conversion:
    raw_value = col(field.name)
    match field.kind:
        case Kind.TEXT:
            value, faults = _convert_string(raw_value, field, contract)
        case Kind.DATE:
            value, faults = _parsed(field, "bad_date")
        case Kind.FLAG:
            value, faults = parse_flag(raw_value), {}
        case Kind.INTEGER:
            value, faults = _parsed(field, "bad_number")
        case Kind.MONEY:
            value, faults = _convert_money(*_parsed(field, "bad_number"))
    return _Conversion(value, {"absent": raw_value.isNull(), **faults})


def _trim_or_empty(raw_value: Column) -> Column:
    return coalesce(trim(raw_value), lit(""))


def _convert_string(
    raw_value: Column, field: Field, contract: TableContract
) -> _Conversion:
    text = _trim_or_empty(raw_value)
    length_check = {"too_long": is_too_long(raw_value, field.max_length)}
    if field.name == contract.key:
        return _Conversion(
            trim_to_null(raw_value), {"missing": text == "", **length_check}
        )
    return _Conversion(text, length_check)


def _parsed(field: Field, error_code: str) -> _Conversion:
    value = col("_parsed")[field.name]
    is_missing = value.isNull() & (_trim_or_empty(col(field.name)) == "")
    return _Conversion(value, {"missing": is_missing, error_code: value.isNull()})


def _convert_money(amount: Column, faults: Mapping[str, Column]) -> _Conversion:
    return _Conversion(
        to_money(amount), {**faults, "out_of_range": ~fits_money(amount)}
    )
