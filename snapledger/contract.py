"""The table contract: one declaration that schemas, conversions, checks and DDL all derive from."""

from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

MONEY_TYPE = DecimalType(10, 2)
ISO_DATE = "yyyy-MM-dd"
MONTH_FIRST_DATE = "M/d/yyyy"
DATE_FORMATS = (ISO_DATE, MONTH_FIRST_DATE)


class Kind(Enum):
    """What a field holds: its type as the feed sends it, and its type in the table."""

    TEXT = (StringType(), StringType())
    INTEGER = (IntegerType(), IntegerType())
    MONEY = (DoubleType(), MONEY_TYPE)
    DATE = (StringType(), DateType())
    FLAG = (BooleanType(), BooleanType())

    def __init__(self, wire_type: DataType, stored_type: DataType):
        self.wire_type = wire_type
        self.stored_type = stored_type


@dataclass(frozen=True)
class Field:
    """One field of a record.

    `max_length` limits text, in code points. `product_of` names two fields whose product replaces
    whatever the feed sent for this one.
    """

    name: str
    kind: Kind
    max_length: int | None = None
    product_of: tuple[str, str] | None = None

    def __post_init__(self):
        if (self.kind is Kind.TEXT) != (self.max_length is not None):
            raise ValueError(
                f"{self.name}: text fields, and only they, need a max_length"
            )


class ColumnInfo(NamedTuple):
    """One line of a table's column listing."""

    ordinal_position: int
    column_name: str
    data_type: str
    is_nullable: str


@dataclass(frozen=True)
class TableContract:
    """The fields of a keyed table and the date formats that its feed may use."""

    name: str
    key: str
    fields: tuple[Field, ...]
    date_formats: tuple[str, ...] = DATE_FORMATS

    def __post_init__(self):
        if self.key not in self.names:
            raise ValueError(f"the key {self.key} is not a field of {self.name}")

    def limited_to(self, *names: str) -> "TableContract":
        """The contract for the key and the fields named, so that a check reads no others."""
        kept = {self.key, *names}
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in kept)
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def wire_schema(self) -> StructType:
        """The schema that the feed is parsed under. Every field may be null."""
        return StructType(
            [StructField(field.name, field.kind.wire_type) for field in self.fields]
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema that users query. Length limits travel as field metadata."""
        return StructType(
            [
                StructField(
                    field.name,
                    field.kind.stored_type,
                    nullable=field.name != self.key,
                    metadata=(
                        {"max_length": field.max_length} if field.max_length else {}
                    ),
                )
                for field in self.fields
            ]
        )


def describe_schema(schema: StructType) -> list[ColumnInfo]:
    """List a schema's columns the way a database would, with SQL type names."""
    columns = []
    for position, field in enumerate(schema, start=1):
        limit = field.metadata.get("max_length")
        data_type = f"varchar({limit})" if limit else field.dataType.simpleString()
        is_nullable = "YES" if field.nullable else "NO"
        columns.append(ColumnInfo(position, field.name, data_type, is_nullable))
    return columns


# The transaction record: field names, order, types and length limits of the target table.
TRANSACTIONS = TableContract(
    name="transactions",
    key="transaction_id",
    fields=(
        Field("transaction_id", Kind.TEXT, max_length=20),
        Field("user_id", Kind.INTEGER),
        Field("product_id", Kind.TEXT, max_length=20),
        Field("product_category", Kind.TEXT, max_length=100),
        Field("quantity", Kind.INTEGER),
        Field("price_per_unit", Kind.MONEY),
        Field("payment_method", Kind.TEXT, max_length=50),
        Field("transaction_date", Kind.DATE),
        Field("shipping_country", Kind.TEXT, max_length=50),
        Field("is_returned", Kind.FLAG),
        Field("total_price", Kind.MONEY, product_of=("price_per_unit", "quantity")),
    ),
)
