"""Every job of the package by name, for the command line and for tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohort_engine.plans import featurizing, labelling, loading, scoring, streams, studies

_MODULES = (loading, labelling, featurizing, scoring, studies, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public ``(spark, data_dir)`` functions of the plan modules, by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found
