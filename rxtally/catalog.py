"""Registry of the queries and jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = ("rxtally.plans", "rxtally.streaming", "rxtally.models")


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries found in the query packages, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries |= discover_queries(importlib.import_module(module_info.name))
    return queries


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose first parameters are `(spark, data_dir)`."""
    members = vars(module).items()
    return {
        name: member for name, member in members if _is_query(member, module.__name__)
    }


def _is_query(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
