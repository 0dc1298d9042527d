"""Loading of the SQL statements stored alongside the queries."""

from pathlib import Path
from string import Template


def statement(name: str) -> str:
    """Load the DuckDB statement ``<name>.sql``, inlining ``other.sql`` for each ``$other``."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {n: f"(\n{statement(n)})" for n in template.get_identifiers()}
    )


def has_statement(name: str) -> bool:
    """Return whether a statement with the given name exists."""
    return any(Path(__file__).parent.glob(f"*/{name}.sql"))
