"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import (
    customers,
    dashboard,
    invoices,
    live_figures,
    live_orders,
    predictions,
    releases,
    segmentation,
)

_MODULES = (
    invoices,
    customers,
    segmentation,
    releases,
    dashboard,
    predictions,
    live_orders,
    live_figures,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
