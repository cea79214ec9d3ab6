"""Registry of available jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gradeflow.plans import (
    attention,
    comparison,
    confidence,
    evaluation,
    files,
    graders,
    heads,
    importing,
    labels,
    metrics,
    networks,
    preprocessing,
    runs,
    sampling,
    scoring,
    shift,
)
from gradeflow.streaming import grading, intake, uploads
from gradeflow.streaming import runs as live_runs

# Job modules, in pipeline order.
_MODULES = (
    importing,
    labels,
    files,
    sampling,
    preprocessing,
    graders,
    heads,
    networks,
    runs,
    scoring,
    evaluation,
    metrics,
    confidence,
    comparison,
    shift,
    attention,
    intake,
    grading,
    uploads,
    live_runs,
)

# Register every public function defined in these modules as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
