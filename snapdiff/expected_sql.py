"""DuckDB SQL that states what several jobs return, used to test them.

Each ``sql/<job>.sql`` file is the job's result written as plain SQL over the
landed tables (registered as views under their table names). Its first line
names the shared CTE files (``sql/_<name>.sql``) it builds on; they are
joined into one ``WITH`` clause in the order given.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_PREFIX = "-- with:"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_for(job: str) -> str:
    """The complete DuckDB statement for ``job``.

    A body that does not start with SELECT begins with CTEs of its own,
    which follow the shared ones.
    """
    text = _read(job).strip()
    parts: list[str] = []
    first, _, rest = text.partition("\n")
    if first.startswith(_PREFIX):
        parts = [p.strip() for p in first[len(_PREFIX):].split(",") if p.strip()]
        text = rest.strip()
    ctes = [_read(p).strip() for p in parts]
    if not text.upper().startswith("SELECT"):
        head, _, select = text.rpartition("\nSELECT")
        ctes.append(head.strip())
        text = "SELECT" + select
    if not ctes:
        return text + "\n"
    return "WITH " + ",\n".join(ctes) + "\n" + text + "\n"


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_sql() -> dict[str, str]:
    return {job: sql_for(job) for job in jobs_with_sql()}
