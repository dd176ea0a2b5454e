"""Discover runnable jobs and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from lakemirror import plans

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_jobs() -> dict[str, Job]:
    packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{package}.jobs") for package in packages
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }
