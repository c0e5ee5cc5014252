"""Predefined jobs that run on a directory of tables.

Every job is a function ``(spark, tables_dir) -> DataFrame``. Jobs that write files also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

If a job's result can be expressed in plain SQL, a reference query follows the job as a constant named after it
(DuckDB dialect, tables referenced by name). These queries are only executed by the tests.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's jobs, keyed by name. A job is any public function with a ``tables_dir`` parameter."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if "tables_dir" in signature(member).parameters
    }
