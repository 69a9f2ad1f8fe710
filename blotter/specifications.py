"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder, in one file named after each query. They
reference the input tables by name, favour clarity over performance, and provide the expected results
when testing the Spark jobs. ``{{name}}`` in a statement expands to the contents of ``name.sql``;
files whose names begin with an underscore are include-only fragments.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_specifications() -> dict[str, str]:
    """Return the reference SQL statements by query name, with all includes expanded."""
    templates = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(match[1]), templates[name]
        )

    return {
        name: expand_includes(name) for name in templates if not name.startswith("_")
    }
