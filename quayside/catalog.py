"""Registry of built-in queries by name. Each query takes a SparkSession and a directory of input datasets."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quayside.audit import queries as audit
from quayside.calendars import queries as calendars
from quayside.forecasts import queries as forecasts
from quayside.landing import queries as landing
from quayside.monitoring import queries as monitoring
from quayside.plans import queries as plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name in definition order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(calendars, landing, audit, plans, monitoring, forecasts)
