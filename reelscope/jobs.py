"""The catalogue of runnable jobs: every ``plans`` function of ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans import (
    activity,
    approx,
    audience,
    finance,
    insights,
    inventory,
    loading,
    marts,
    modeling,
    privacy,
    quality,
    revenue,
    sessions,
    stream_jobs,
    stream_monitors,
    viewers,
)

MODULES = (
    audience, viewers, revenue, quality, inventory, activity, approx, insights, loading, modeling,
    stream_jobs, stream_monitors, finance, marts, privacy, sessions,
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function, for every public function taking exactly (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def describe(name: str) -> str:
    """First line of the job's docstring, or of the ``*_of`` operator it calls."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is None:
            continue
        candidates = [fn]
        candidates += [getattr(module, m, None) for m in re.findall(r"\b(\w+_of)\(", inspect.getsource(fn))]
        for candidate in candidates:
            doc = (candidate.__doc__ or "").strip() if candidate is not None else ""
            if doc:
                return doc.splitlines()[0]
    return ""
