"""Reference SQL defining each job's expected output, stored next to the job as `<job>.sql`.

The SQL uses the DuckDB dialect and favours clarity over scalability: it uses pairwise joins and
global sorts that the jobs avoid. The tests compare every job's output against it.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_path(job: Callable) -> Traversable:
    return files(job.__module__) / f"{job.__name__}.sql"


def has_sql_definition(job: Callable) -> bool:
    return _get_sql_path(job).is_file()


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs in `plans` to form a single statement over the source tables."""
    shared_ctes = (files("sanimart.plans") / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{sql})"


def load_sql_definition(job: Callable) -> str:
    return prepend_shared_ctes(_get_sql_path(job).read_text(encoding="utf-8"))
