"""Reference implementations of the queries, written as naive DuckDB SQL over views named after the input tables."""

import re
from importlib.resources import files

_SQL_DIR = files("phaselens.plans") / "sql"
_VIEW_PATTERN = re.compile(r"^CREATE VIEW (\w+) AS\n(.*?);$", re.MULTILINE | re.DOTALL)


def has_specification(query_name: str) -> bool:
    """Return whether the query has reference SQL. Estimates, samples and models cannot be specified in SQL."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def specification(query_name: str) -> str:
    """Build a self-contained SQL statement for the query, inlining the shared steps and views it uses as CTEs."""
    statement = (
        (_SQL_DIR / f"{query_name}.sql")
        .read_text()
        .format_map(_load_view_ctes("shared_steps"))
    )
    ctes = []
    for name, definition in reversed(_load_view_ctes("shared_views").items()):
        if re.search(rf"\b{name}\b", "\n".join([statement, *ctes])):
            ctes.insert(0, definition)
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _load_view_ctes(file_stem: str) -> dict[str, str]:
    views = _VIEW_PATTERN.findall((_SQL_DIR / f"{file_stem}.sql").read_text())
    return {name: f"{name} AS (\n{body}\n)" for name, body in views}
