"""DuckDB reference queries that define the expected job results for tests."""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining each ``$dependency`` placeholder as a subquery."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            dependency: f"(\n{load_statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )


def has_statement(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES
