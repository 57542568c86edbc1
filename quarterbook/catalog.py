"""Job discovery. A job is any ``run_<name>`` function that takes ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "accounts",
    "analytics",
    "learning",
    "plans",
    "quality",
    "registry",
    "serving",
    "sources",
    "streaming",
)


def jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs in the given packages and return them keyed by name, in module order."""
    jobs_by_name = {}
    for package in (
        importlib.import_module(f"quarterbook.{name}") for name in packages
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    name.startswith("run_")
                    and inspect.isfunction(function)
                    and function.__module__ == module_info.name
                ):
                    jobs_by_name[name.removeprefix("run_")] = function
    return jobs_by_name


def get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's optional parameters mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }
