"""Reference implementations of the jobs in DuckDB SQL, used to verify the Spark results.

Each statement lives in the ``sql`` folder next to the code it mirrors. ``${name}`` includes another
statement by name; scalar snippets are written for DuckDB's dot-style function chaining.
"""

from __future__ import annotations

import re
from html.entities import name2codepoint
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_CONSTANTS = {"named_characters": f"MAP {name2codepoint}"}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = re.sub(
        r"(?m)^--.*\n", "", _SQL_FILES[name].read_text(encoding="utf-8")
    ).strip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _CONSTANTS.get(match[1]) or load_statement(match[1]),
        sql,
    )
