"""Discover the queries and streaming jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from plenaria import plans, streaming
from plenaria.streaming.job import StreamJob


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take ``spark`` and ``source`` and return a DataFrame, keyed by name."""
    functions = (
        member for member in _iter_public_members() if inspect.isfunction(member)
    )
    return {func.__name__: func for func in functions if _is_query(func)}


def discover_streams() -> dict[str, StreamJob]:
    """Return the streaming jobs, keyed by name."""
    return {
        member.name: member
        for member in _iter_public_members()
        if isinstance(member, StreamJob)
    }


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def _iter_public_members() -> Iterator[object]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            yield from (
                member for name, member in members.items() if not name.startswith("_")
            )
