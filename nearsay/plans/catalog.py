"""Discovery of named queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from nearsay.plans import (
    deliveries,
    proximity,
    reviews,
    streams,
    text,
    text_reports,
    training,
)


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Callable]:
    """Return all queries in this package, keyed by name. Each takes ``(spark, data_dir)``."""
    modules = (proximity, deliveries, reviews, text, text_reports, training, streams)
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }
