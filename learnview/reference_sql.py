"""Reference SQL for checking the jobs.

Next to the operator, plan, source and streaming modules, a ``sql`` folder
holds, for many jobs, a plain SQL statement stating the job's result
literally (for example with substring containment where the job uses an
equi-join rewrite).  The statements run on DuckDB over the same tables,
registered as views under their table names, and the tests compare each job
with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HOME = Path(__file__).parent
_FOLDERS = ("operators", "plans", "sources", "streaming")


def reference_sql_files() -> dict[str, Path]:
    """Job name to its reference SQL file."""
    found: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_HOME / folder / "sql").glob("*.sql")):
            found[path.stem] = path
    return found


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return reference_sql_files()[name].read_text()
