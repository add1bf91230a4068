"""Load JSON and CSV feeds into validated, typed, keyed Apache Spark tables and report on them."""

from snapledger.contract import TRANSACTIONS, Field, Kind, TableContract

__all__ = ["TRANSACTIONS", "Field", "Kind", "TableContract"]
__version__ = "0.1.0"
