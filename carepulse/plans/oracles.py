"""DuckDB SQL that states what several queries return.

The SQL reads the raw extracts as views named like the extract files.
``staged_extracts.sql``, ``clinical_model.sql`` and ``live_feed.sql`` hold
shared common table expressions; each ``<query>.sql`` file is the final SELECT over them.  The
tests run a query in Spark and its SQL in DuckDB and compare the rows.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("staged_extracts", "clinical_model", "live_feed")


def _read(name: str) -> str:
    return resources.files("carepulse.sql").joinpath(f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def oracle_names() -> list[str]:
    """Queries that have DuckDB SQL."""
    files = resources.files("carepulse.sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] not in SHARED)


def with_shared(select: str) -> str:
    """``select`` preceded by the shared staged-extract, model and feed expressions."""
    shared = ",\n".join(_strip_comments(_read(s)).strip() for s in SHARED)
    return f"WITH {shared}\n{select}"


def oracle_sql(name: str) -> str:
    """The complete SQL of one query: shared expressions, then its final SELECT."""
    return with_shared(_strip_comments(_read(name)).strip())


def oracle_queries() -> dict[str, str]:
    return {name: oracle_sql(name) for name in oracle_names()}
