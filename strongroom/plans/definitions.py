"""Reference queries that define each job's expected output in DuckDB SQL over input table views.

Each ``.sql`` file in ``sql`` is named after its job. The queries favor clarity over scalability
and share no code with the jobs; the tests compare the results of the two implementations.
``{{name}}`` expands to the common table expressions in ``_name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_jobs() -> list[str]:
    file_names = (
        file.name for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )
    return sorted(
        name.removesuffix(".sql") for name in file_names if not name.startswith("_")
    )


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query as a single statement, expanding CTE placeholders."""
    template = (_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_job_sql(f"_{match[1]}"), template
    )
