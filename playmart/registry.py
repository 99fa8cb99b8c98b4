"""Registry of jobs by name, with the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from playmart.analytics import jobs as analytics
from playmart.plans import jobs as plans
from playmart.quality import jobs as quality
from playmart.streaming import jobs as streaming

# A job is a public function in a `jobs` module that takes a SparkSession and a dataset directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        plans,
        quality,
        analytics,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def expected_sql(name: str) -> str | None:
    """Return a job's reference DuckDB query over the dataset, or None if SQL can't express it."""
    package = inspect.getmodule(JOBS[name]).__package__
    sql_file = files(package) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
