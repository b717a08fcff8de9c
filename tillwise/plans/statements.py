"""Reference SQL statements, in DuckDB's dialect, that the tests compare job results against.

``sql/NAME.sql`` defines the expected result of job ``NAME`` over views of the input tables. A first-line directive
such as ``-- uses: campaign_scope`` makes other statements available to it as tables.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return a self-contained statement with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    statements = {}
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            statements |= _load_with_dependencies(dependency.strip())
    return statements | {name: sql}
