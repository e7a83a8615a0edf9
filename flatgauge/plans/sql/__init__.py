"""Spark-independent reference implementations of queries in DuckDB SQL, used in tests and as exact definitions.

`<query>.sql` implements the query of the same name. `$name` is a placeholder for the statement in another file. Files
prefixed with an underscore are reusable subqueries rather than standalone queries.
"""

from importlib.resources import files
from string import Template


def load_statement(name: str) -> str:
    """Load `<name>.sql`, recursively inlining the statements it references as subqueries."""
    template = Template(
        (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()}
    )


def load_query_statements() -> dict[str, str]:
    """Load the SQL of every query that has a reference implementation, keyed by query name."""
    names = [
        entry.name.removesuffix(".sql")
        for entry in files(__package__).iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        name: load_statement(name) for name in sorted(names) if not name.startswith("_")
    }
