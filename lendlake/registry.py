"""Registry of named queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendlake.mining import queries as mining
from lendlake.models import queries as models
from lendlake.plans import queries as plans
from lendlake.quality import queries as quality
from lendlake.reports import queries as reports
from lendlake.sources import queries as sources
from lendlake.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (reports, quality, sources, plans, streaming, mining, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
