"""Registry for looking up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wavetally.plans import (
    analysis,
    cleaning,
    loading,
    models,
    places,
    quality,
    reports,
    streams,
)

_JOB_MODULES = (cleaning, loading, places, reports, analysis, quality, streams, models)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
