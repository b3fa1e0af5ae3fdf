"""Registry of jobs that can be run by name on a folder, discovered from their modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starmart.learning import deliveries, demand, recommendations, returns, segments
from starmart.plans import refreshes, steps, table_loads, warehouse_loads
from starmart.quality import audits, masters, outstanding, rejects, source_checks
from starmart.reports import (
    authors,
    books,
    customers,
    estimates,
    fulfilment,
    marts,
    sales,
    status_log,
)
from starmart.sources import staging

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find public functions that require only a session and a folder and return a DataFrame."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            is_exported = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            takes_folder = required in (["spark", "location"], ["spark", "source_dir"])
            if (
                is_exported
                and takes_folder
                and signature.return_annotation == "DataFrame"
            ):
                jobs[name] = function
    return jobs


JOB_GROUPS = {
    "Reports": discover_jobs(
        sales, books, authors, customers, fulfilment, marts, status_log
    ),
    "Estimates": discover_jobs(estimates),
    "Models": discover_jobs(deliveries, returns, demand, recommendations, segments),
    "Data quality": discover_jobs(source_checks, rejects, masters, audits),
    "Loads": discover_jobs(staging, warehouse_loads, table_loads),
    "Refreshes": discover_jobs(refreshes, outstanding),
    "Load steps": discover_jobs(steps),
}
JOBS = {name: job for group in JOB_GROUPS.values() for name, job in group.items()}


def accepts_parameter(job: Job, parameter: str) -> bool:
    """Return whether a job accepts the given parameter."""
    return parameter in inspect.signature(job).parameters


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
