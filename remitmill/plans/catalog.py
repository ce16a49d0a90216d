"""Discover the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from remitmill import plans


def _is_job(name: str, function: Callable) -> bool:
    return not name.startswith("_") and list(inspect.signature(function).parameters)[
        :2
    ] == ["spark", "data_dir"]


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package whose first parameters are ``spark`` and ``data_dir``."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(name, function)
    }
