"""What the queries return, stated once more in plain DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from importlib import resources

_SHARED_CTES_NAME = "shared_terms"


def list_statement_names(package: str = __name__) -> list[str]:
    """The names of the statements in a package."""
    files = [entry.name for entry in resources.files(package).iterdir()]
    return sorted(
        {name.removesuffix(".sql") for name in files if name.endswith(".sql")}
        - {_SHARED_CTES_NAME}
    )


def load_statement(name: str, package: str = __name__) -> str:
    """The statement of this name, ready to run over the tables of a data folder."""
    return with_shared_ctes(_read_sql_resource(package, name))


def with_shared_ctes(select: str) -> str:
    """Precede a query by the named subqueries that all statements share, such as `lines` and `pairs`."""
    return (
        f"{_read_sql_resource(__name__, _SHARED_CTES_NAME)}SELECT * FROM (\n{select})"
    )


def _read_sql_resource(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
