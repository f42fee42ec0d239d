"""All ready-made jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barolake.plans import (
    application,
    averages,
    detection,
    history,
    incidents,
    ingest,
    ingest_health,
    maintenance,
    models,
    places,
    sensor_health,
    signals,
    sketches,
    storage,
    streams,
    traffic,
    tuning,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    application,
    ingest,
    storage,
    detection,
    history,
    averages,
    streams,
    maintenance,
    ingest_health,
    traffic,
    sensor_health,
    incidents,
    tuning,
    signals,
    places,
    sketches,
    models,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_job_sql(name: str) -> str | None:
    """The DuckDB statement of a job's result, if it can be stated exactly."""
    return getattr(inspect.getmodule(JOBS[name]), f"{name.upper()}_SQL", None)


def get_job_parameters(name: str) -> list[str]:
    """The keyword arguments that a job takes after the session and the snapshot's folder."""
    return list(inspect.signature(JOBS[name]).parameters)[2:]
