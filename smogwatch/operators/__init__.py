"""DataFrame -> DataFrame building blocks of the jobs."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the expected result of job ``name`` over the tables,
    registered as views under their table names."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of the jobs that have an expected-result statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
