"""Discover the jobs that run on an input directory and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "history",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Find the public functions that require only (spark, data_dir) and return a DataFrame."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            defined_in_module = function.__module__ == module.__name__
            if defined_in_module and not name.startswith("_") and _is_job(function):
                jobs[name] = function
    return jobs


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_parameter(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    parameters = list(signature.parameters.values())
    return (
        signature.return_annotation is DataFrame
        and [parameter.name for parameter in parameters[:2]] == ["spark", "data_dir"]
        and all(
            parameter.default is not parameter.empty for parameter in parameters[2:]
        )
    )
