"""Job discovery for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadtide import jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions whose first parameters are `spark, input_dir`, by name."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, job in functions:
            if list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]:
                jobs_by_name[name] = job
    return dict(sorted(jobs_by_name.items()))
