"""Discovery of fleet models and the reference SQL definitions they are tested against.

A model's definition is a DuckDB query over the source tables, stored next to the model in a file
named after it. It specifies the expected rows as simply as possible and is not meant to scale.
Surrogate keys are computed with ``xxh64``, ``le64`` and ``le32``, which the tests provide.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_LAYERS = ("silver", "gold", "quality", "monitoring", "analytics")


def discover_models() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    models = {}
    for layer in _LAYERS:
        package = importlib.import_module(f"{__package__}.{layer}")
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            members = inspect.getmembers(module, _is_model)
            models.update(
                {name: f for name, f in members if f.__module__ == module.__name__}
            )
    return models


def get_sql_definition(model: Callable) -> str | None:
    """Return the reference SQL for ``model``, or None for an estimated or unspecified result."""
    path = Path(inspect.getfile(model)).with_name(f"{model.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _is_model(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
