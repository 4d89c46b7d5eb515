"""Discover reports and jobs by introspection, so there is no registry to maintain."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from tallyard import plans, streaming


def _iter_public_functions() -> Iterator[tuple[str, Callable]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                if func.__module__ == module_info.name and not name.startswith("_"):
                    yield name, func


def discover_reports() -> dict[str, Callable]:
    """Return the public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: func
        for name, func in _iter_public_functions()
        if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Callable]:
    """Return the ``run_<name>`` functions, keyed by ``<name>``."""
    return {
        name.removeprefix("run_"): func
        for name, func in _iter_public_functions()
        if name.startswith("run_")
    }
