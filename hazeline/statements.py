"""Reference SQL for the named queries, in the DuckDB dialect.

Each package stores its statements in its ``sql`` directory. They favor clarity over scalability,
and the tests validate the Spark jobs against them. ``${name}`` includes another statement.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {include: statement(include) for include in template.get_identifiers()}
    )
