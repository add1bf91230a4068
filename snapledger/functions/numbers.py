"""Numeric and money expressions that never throw, regardless of input or ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from snapledger.contract import MONEY_TYPE

MONEY_SUM_TYPE = DecimalType(20, 2)

# The smallest magnitude that overflows decimal(10,2) when rounded to cents.
_MONEY_LIMIT = 99_999_999.995

# A plain cast would also accept "1d", "0x1p3", "NaN" and numbers padded with tabs.
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, or return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double, or return null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def line_total(price: Column, quantity: Column) -> Column:
    """Multiply price by quantity in double precision and round half away from zero to cents.

    Rounding uses the product's string representation, so 1.005 x 1 gives 1.01, while 1.115 x 3,
    which is 3.3449999999999998 as a double, gives 3.34.
    """
    return F.round(price * quantity, 2)


def fits_money(amount: Column) -> Column:
    """Check whether a double fits in MONEY_TYPE. Cheaper than attempting the cast."""
    return F.abs(amount) < _MONEY_LIMIT


def to_money(amount: Column) -> Column:
    """A double rounded half away from zero to decimal(10,2); null if it does not fit."""
    return when(fits_money(amount), amount.try_cast(MONEY_TYPE))


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else when(where, amount)
    return coalesce(F.sum(filtered_amount), lit(0)).cast(MONEY_SUM_TYPE)
