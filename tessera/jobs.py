"""The jobs by name: every function of the plan and stream modules from (spark, data_dir) to a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import alerts, apps, articles, crimes, market, payments, pollution, ratings, survey
from tessera.streaming import jobs as streams

MODULES = [pollution, crimes, apps, alerts, ratings, payments, survey, articles, market, streams]


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    return list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame)


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, data_dir)."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                out[name] = fn
    return out
