"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsift.plans import (
    charts,
    cleaning,
    contamination,
    feed,
    fences,
    modelling,
    months,
    profiles,
    reconciliation,
    reports,
    revenue,
    significance,
    uploads,
    whole_jobs,
)

_QUERY_MODULES = (
    whole_jobs,
    uploads,
    profiles,
    fences,
    cleaning,
    contamination,
    revenue,
    months,
    charts,
    significance,
    reconciliation,
    reports,
    modelling,
    feed,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def writes_outputs(name: str) -> bool:
    """Return whether the query writes its own outputs, as indicated by an `output` parameter."""
    return "output" in inspect.signature(QUERIES[name]).parameters
