"""Reference SQL (DuckDB dialect) kept beside the queries it states.

A file may include another as a common table expression with
``{name}``; the included file's leading comment lines are dropped.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def _body(name: str) -> str:
    text = resources.files("dishflow.queries").joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()
    return _INCLUDE.sub(lambda m: _body(m.group(1)), body)


def reference_sql(name: str) -> str:
    """The SQL of ``<name>.sql`` with its includes expanded."""
    text = resources.files("dishflow.queries").joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: _body(m.group(1)), text)
