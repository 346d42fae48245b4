"""Registry of named queries, used by the CLI and other callers to look up a query by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from housebook.plans import analysis, cleaning, history, publishing, quality, reports
from housebook.streaming import plans as streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (cleaning, reports, publishing, quality, analysis, history, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
