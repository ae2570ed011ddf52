"""DuckDB reference queries for validating plan output on small datasets."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def crosschecked_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    names = {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}
    return sorted(names - {_SHARED_VIEWS_NAME})


def crosscheck_sql(name: str) -> str:
    """Return the reference query for ``name``. It expects views named after the landed tables."""
    return with_shared_views(_read_sql(name))


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to ``query``."""
    return f"{_read_sql(_SHARED_VIEWS_NAME)}SELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
