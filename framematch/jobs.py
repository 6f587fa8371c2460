"""Discovery of the jobs that run over a data folder."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from framematch import plans, streaming

Job = Callable[..., DataFrame]

_EXCLUDED_MODULES = ("framematch.plans.inputs",)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` and `streaming` that take ``(spark, data_dir, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                defined_in_job_module = (
                    function.__module__ == module.name
                    and module.name not in _EXCLUDED_MODULES
                )
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    defined_in_job_module
                    and has_job_signature
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs
