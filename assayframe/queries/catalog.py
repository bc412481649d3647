"""Query discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from assayframe.queries import (
    archive,
    cleaning,
    datasets,
    extraction,
    features,
    graphs,
    profiling,
    replicates,
    updates,
)

_QUERY_MODULES = (
    extraction,
    cleaning,
    replicates,
    graphs,
    features,
    profiling,
    datasets,
    archive,
    updates,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that take a `data_dir`, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(query).parameters
    }
