"""Discovery of jobs and their equivalent SQL queries by name."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Return the public functions in each ``<subject>/jobs.py`` whose first parameters are ``spark, data_dir``."""
    subjects = {}
    for path in sorted(_PLANS_DIR.glob("*/jobs.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.jobs")
        subjects[path.parent.name] = {
            name: function
            for name, function in vars(module).items()
            if inspect.isfunction(function)
            and function.__module__ == module.__name__
            and not name.startswith("_")
            and list(inspect.signature(function).parameters)[:2]
            == ["spark", "data_dir"]
        }
    return subjects


def all_jobs() -> dict[str, Job]:
    return {
        name: job for jobs in jobs_by_subject().values() for name, job in jobs.items()
    }


def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PLANS_DIR.glob("*/*.sql"))}


def standalone_sql(name: str) -> str:
    """Build a DuckDB query over only the input tables, recursively inlining ``-- Uses:`` dependencies as CTEs."""
    files, ctes = sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
