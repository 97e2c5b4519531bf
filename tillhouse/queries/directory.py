"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.queries import (
    comments,
    dimensions,
    ingest,
    quality,
    sales,
    search,
    trade,
    traffic,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingest, dimensions, trade, sales, traffic, search, comments, quality)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
