"""Registry of built-in jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowferry.plans import (
    audit_trail,
    dry_runs,
    inspection,
    mirrors,
    pulls,
    pushes,
    repairs,
    slices,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        pulls,
        pushes,
        dry_runs,
        audit_trail,
        mirrors,
        inspection,
        repairs,
        slices,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
