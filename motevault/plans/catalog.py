"""Catalog of all plans, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from motevault.plans import (
    air_quality,
    archive,
    explorer,
    ingest,
    models,
    network,
    quality,
    stations,
    streams,
)

MODULES = (
    ingest,
    archive,
    stations,
    explorer,
    quality,
    air_quality,
    network,
    models,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(name: str) -> str:
    """Return the first line of the named plan's docstring."""
    return inspect.getdoc(PLANS[name]).partition("\n")[0]
