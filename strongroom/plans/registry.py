"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame

from strongroom.plans import (
    change_capture,
    csv_loads,
    customers,
    history,
    logistics,
    marts,
    nightly,
    quality,
    satellites,
    streams,
    vault_loads,
)

Job = Callable[..., DataFrame]

MODULES = (
    nightly,
    marts,
    streams,
    vault_loads,
    satellites,
    history,
    change_capture,
    csv_loads,
    customers,
    logistics,
    quality,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return every public function defined in ``module`` as a job, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
