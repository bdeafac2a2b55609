"""Registry of the jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from syllabase import plans, streaming


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in `plans` and `streaming` that take `spark` and return a DataFrame."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            )
            registry.update(
                (name, job)
                for name, job in members
                if job.__module__ == module_info.name
            )
    return dict(sorted(registry.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )
