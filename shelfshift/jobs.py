"""Job discovery. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from shelfshift import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    return find_jobs_in_modules(
        import_module(module.name)
        for package in (plans, streaming)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    )


def find_jobs_in_modules(modules: Iterable[ModuleType]) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
