"""Job registry, keyed by name.

A job is a public function in ``plans`` or ``streaming`` whose first two parameters are (spark, data_dir).
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricepanel.plans import (
    archive,
    backtests,
    configured,
    exploration,
    exports,
    features,
    forecasts,
    governance,
    ingestion,
    monitoring,
    pooled,
    refresh,
    trading,
    training,
)
from pricepanel.streaming import closes, quotes

MODULES = (
    refresh,
    configured,
    ingestion,
    archive,
    exports,
    features,
    training,
    pooled,
    backtests,
    forecasts,
    monitoring,
    governance,
    trading,
    exploration,
    quotes,
    closes,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
