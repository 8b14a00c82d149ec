"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wallwalk import plans


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return discover_jobs(
        *(importlib.import_module(module_info.name) for module_info in module_infos)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
