"""Predefined jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that publish results write to the session's lakehouse; see ``open_lakehouse``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in this package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = [info.name for info in module_infos if not info.ispkg]
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and name[0] != "_"
    }
