"""Registry of the analyses, jobs, models and replays that require only the input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from feedpulse import jobs, models, plans, streaming

Query = Callable[..., DataFrame]


@cache
def queries() -> dict[str, Query]:
    """Discover the public functions whose only required parameters are ``spark`` and ``tables``."""
    registry = {}
    for package in (jobs, plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            registry |= {
                name: member
                for name, member in members.items()
                if _is_query(member, module_info.name)
            }
    return registry


def _is_query(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "tables"] and not member.__name__.startswith("_")
