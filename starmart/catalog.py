"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "plans",
    "reports",
    "quality",
    "analytics",
    "maintenance",
    "streaming",
    "models",
)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = import_module(f"starmart.{package}.jobs")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
