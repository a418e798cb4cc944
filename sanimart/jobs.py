"""Job discovery. A job is a public function whose first parameters are `spark` and `source`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("loading", "quality", "reports", "analysis", "models", "streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = import_module(f"sanimart.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for _, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if func.__module__ == module_info.name and _is_job(func):
                    jobs[func.__name__] = func
    return jobs


def _is_job(func: Callable) -> bool:
    leading_params = list(inspect.signature(func).parameters)[:2]
    return leading_params == ["spark", "source"] and not func.__name__.startswith("_")
