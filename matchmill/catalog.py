"""Discovery of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from matchmill import models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required_params = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required_params == ["spark", "data_dir"] and not func.__name__.startswith(
        "_"
    )


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in the job packages whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module.name and _is_job(job)
            }
    return jobs


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
