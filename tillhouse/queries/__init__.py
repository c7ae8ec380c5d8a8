"""Ready-made queries, each a function of a session and a folder of Parquet tables.

Queries that maintain stored tables do so in a new store in the shared scratch folder; the jobs in
`tillhouse.plans` and `tillhouse.streaming` do the same work on a store of your choice.

A constant `NAME_SQL` beside the query `name` states its result in plain DuckDB SQL, with no regard
for scale. The tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("inputs", "shared_sql")


def all_queries() -> dict[str, Query]:
    """The public functions of this package's modules, by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """The DuckDB statement that gives the same result as `query`, if there is one."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
