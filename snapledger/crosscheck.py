"""Load the DuckDB reference queries used to cross-check job results.

Each SQL file is stored next to its job and reads the input tables by name. The jobs never run
these queries: they are independent implementations that the tests compare job output against.
A `{{name}}` placeholder expands to the contents of `name.sql`.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Return the query in `name.sql` with all includes expanded."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return _INCLUDE.sub(
        lambda match: f"\n{load_sql(match[1])}", path.read_text(encoding="utf-8")
    )
