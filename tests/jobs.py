"""Discover the library's jobs: public functions whose only required parameters are ``(spark, source)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

import touchmark

_PACKAGES = (
    "analytics",
    "audits",
    "loads",
    "models",
    "refresh",
    "sketches",
    "sources",
    "streaming",
    "views",
)


def _is_job(function: Callable) -> bool:
    required_params = [
        p.name
        for p in inspect.signature(function).parameters.values()
        if p.default is p.empty
    ]
    return required_params == ["spark", "source"] and not function.__name__.startswith(
        ("_", "open_", "read_")
    )


def discover_jobs() -> list[Callable]:
    """Return all jobs that run on the marketing logs, in module order."""
    modules = (
        importlib.import_module(f"touchmark.{package}.{module_info.name}")
        for package in _PACKAGES
        for module_info in pkgutil.iter_modules(
            [str(Path(touchmark.__file__).parent / package)]
        )
    )
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    ]


def has_sql_definition(job: Callable) -> bool:
    """Return whether a SQL file defines the job's expected result."""
    return any(Path(touchmark.__file__).parent.glob(f"*/{job.__name__}.sql"))


def job_name(job: Callable) -> str:
    """Return the job's name for use as a test ID."""
    return job.__name__
