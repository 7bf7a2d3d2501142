"""Registry of all ready-to-run jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wakeline.plans import (
    audits,
    feed,
    fleet,
    learning,
    live,
    movement,
    places,
    port_traffic,
    steps,
    upkeep,
)

_JOB_MODULES = (
    feed,
    upkeep,
    places,
    fleet,
    movement,
    port_traffic,
    live,
    learning,
    audits,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
