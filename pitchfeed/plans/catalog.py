"""Catalog of plans, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.plans import (
    audience,
    authors,
    consumers,
    content,
    estimates,
    health,
    live,
    loads,
    network,
    selections,
    topics,
)

_PLAN_MODULES = (
    selections,
    loads,
    topics,
    consumers,
    live,
    health,
    authors,
    audience,
    content,
    network,
    estimates,
)


class Plan(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def discover_plans() -> dict[str, Plan]:
    """Collect every public function in the plan modules, with its docstring and optional reference SQL."""
    return {
        name: Plan(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
