"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.queries import (
    correlations,
    feeds,
    models,
    serving,
    streams,
    tables,
    ticks,
    users,
    workflows,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (
            ticks,
            feeds,
            serving,
            tables,
            streams,
            models,
            users,
            correlations,
            workflows,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
