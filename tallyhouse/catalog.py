"""Query catalog: public functions whose first two parameters are ``spark`` and ``bronze_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import analytics, drilldown, jobs, models, quality


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return query functions keyed by name, ordered by package and module."""
    queries = {}
    for package in (jobs, quality, analytics, models, drilldown):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_public_member = (
                    func.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_member and parameters(func)[:2] == ["spark", "bronze_dir"]:
                    queries[name] = func
    return queries


def parameters(query: Callable[..., DataFrame]) -> list[str]:
    """Return a query's parameter names."""
    return list(inspect.signature(query).parameters)


def summary(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring, with double backticks removed."""
    return inspect.getdoc(query).partition("\n")[0].replace("``", "")
