"""Discover the library's queries by name.

A query is a function ``run_NAME(spark, data_dir)`` defined alongside the operator or job it runs.
It reads its input from the Parquet tables in ``data_dir`` and returns a DataFrame.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "operators", "plans", "streaming", "models")
_PREFIX = "run_"


def all_queries() -> dict[str, Query]:
    """Return every query in the library, keyed by name."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"rxsieve.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith(_PREFIX):
                    queries[name.removeprefix(_PREFIX)] = member
    return queries
