"""Reference implementations of each job in plain DuckDB SQL, for the tests to compare against.

The queries live in the ``sql`` folder next to each job's code. They favour obvious correctness over
performance. A ``{{name}}`` placeholder expands to the query or expression in the file of that name.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _FILES


def plain_sql(name: str) -> str:
    """Return the query with all placeholders expanded. It reads from views named after the input tables."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{plain_sql(match[1])})", template
    )
