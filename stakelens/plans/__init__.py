"""Built-in reports: functions ``(spark, folder, ...)`` that query a register in a Parquet folder.

Each report passes tables and parameters to operators or jobs. If its result can be expressed in
SQL, the reference query is defined next to it as ``<REPORT>_SQL``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stakelens.plans import (
    edges,
    estimates,
    filings,
    history,
    holdings,
    owners,
    risk,
    screening,
    streams,
    structure,
    tables,
)

_REPORT_MODULES = (
    edges,
    holdings,
    owners,
    structure,
    filings,
    screening,
    risk,
    history,
    tables,
    streams,
    estimates,
)


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by name."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
