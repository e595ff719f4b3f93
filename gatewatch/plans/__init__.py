"""Named queries over a folder of standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also
write output take an optional ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "runs",
    "features",
    "extracts",
    "history",
    "exploration",
    "modelling",
    "triage",
    "checks",
    "streams",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
