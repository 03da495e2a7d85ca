"""Discover the public query functions and map them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkloom.queries import (
    analysis,
    deliveries,
    documents,
    drills,
    indexing,
    publishing,
    quality,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (
            documents,
            deliveries,
            indexing,
            publishing,
            drills,
            quality,
            analysis,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }
