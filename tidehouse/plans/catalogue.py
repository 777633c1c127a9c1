"""Discovery of the named queries and the reference SQL for their expected results."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _is_query(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not name.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Query]:
    """Return every query in the subpackages of `tidehouse.plans`, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.walk_packages([str(_PLANS_DIR)], f"{__package__}.")
        if module_info.name.rpartition(".")[0] != __package__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(name, function)
    }


def expand_cte_includes(statement: str) -> str:
    """Replace each `{{name}}` with the common table expressions in `terms/name.sql`."""

    def read_include(match: re.Match) -> str:
        return (
            (_PLANS_DIR / "terms" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return _INCLUDE_PATTERN.sub(read_include, statement)


def expected_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, if any. It reads views named after archive tables."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_cte_includes(path.read_text(encoding="utf-8")) if path.exists() else None
    )
