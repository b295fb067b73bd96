"""Reference SQL definitions of the job outputs, written for DuckDB with the tables as views.

Each query reimplements a job independently of the Spark code, and the tests compare the two
results. A ``${name}`` placeholder expands to the definition with that name.
"""

from importlib.resources import files
from string import Template

_SQL_FILES = {
    entry.name.removesuffix(".sql"): entry
    for package in ("claimsieve.plans", "claimsieve.streaming")
    for entry in (files(package) / "sql").iterdir()
    if entry.name.endswith(".sql")
}


def list_definition_names() -> list[str]:
    return sorted(_SQL_FILES)


def sql_definition(name: str) -> str:
    """Return a definition's SQL with its dependencies recursively inlined as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dep: f"(\n{sql_definition(dep)})" for dep in template.get_identifiers()}
    )
