"""Look up plans and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from logwake.plans import batch, live, models, reports, steps, upkeep

Plan = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("logwake.plans") / "sql"


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (batch, upkeep, live, reports, models, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return the available DuckDB reference queries over the data directory's tables, keyed by plan name."""
    sql_files = (entry for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql"))
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), expand_shared_sql(entry.read_text()))
            for entry in sql_files
        )
    )


def expand_shared_sql(sql: str) -> str:
    """Recursively replace each ``@name`` with the subquery or expression in ``sql/shared/<name>.sql``."""

    def expand_reference(match: re.Match[str]) -> str:
        return (
            "(\n"
            + expand_shared_sql((_SQL_DIR / "shared" / f"{match[1]}.sql").read_text())
            + ")"
        )

    return re.sub(r"@(\w+)", expand_reference, sql)
