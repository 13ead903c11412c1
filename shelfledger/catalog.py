"""Registry of the named queries exposed by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "matching",
    "analytics",
    "learning",
    "streaming",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    Every query takes (spark, data_dir).
    """
    modules = (import_module(f"shelfledger.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
