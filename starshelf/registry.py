"""Discovery of entry points: functions that take a Spark session and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = (
    "ingest",
    "warehouse",
    "quality",
    "recommend",
    "analytics",
    "plans",
    "streaming",
    "graph",
    "learning",
)


def entry_points(*subjects: str) -> dict[str, Callable[..., DataFrame]]:
    """Map names to public functions in the subjects' ``queries`` modules (all by default)."""
    modules = (
        import_module(f"{__package__}.{name}.queries") for name in subjects or SUBJECTS
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
