"""DuckDB SQL equivalents of the queries, written against views named after the tables."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def load_statements() -> dict[str, str]:
    """Load a self-contained SQL statement for each query with exact results, keyed by name."""
    return {
        path.name.removesuffix(".sql"): with_shared_ctes(
            path.read_text(encoding="utf-8")
        )
        for path in sorted(_SQL_DIR.iterdir(), key=lambda path: path.name)
        if path.is_file()
    }


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs listed in the ``-- uses:`` header on the statement's first line."""
    ctes: dict[str, str] = {}
    body = _collect_ctes(sql, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _collect_ctes(sql: str, ctes: dict[str, str]) -> str:
    """Add the CTEs that ``sql`` requires to ``ctes`` in dependency order and return its body."""
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, body = sql.split("\n", 1)
    for name in header.removeprefix(_USES_PREFIX).split():
        if name not in ctes:
            cte_sql = (_SQL_DIR / "terms" / f"{name}.sql").read_text(encoding="utf-8")
            ctes[name] = _collect_ctes(cte_sql, ctes)
    return body
