"""Registry of built-in jobs by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from barwright.queries import (
    charts,
    features,
    indicators,
    loading,
    market,
    models,
    streams,
    tape,
    upkeep,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    loading, upkeep, features, charts, indicators, market, tape, streams, models
)
