"""Discovery of predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.queries import (
    customers,
    deletions,
    exports,
    sales,
    staff,
    stock,
    streams,
    tables,
    uploads,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            sales,
            customers,
            staff,
            stock,
            uploads,
            deletions,
            tables,
            exports,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
