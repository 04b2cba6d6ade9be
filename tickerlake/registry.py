"""Query registry. Each query takes a session, an input directory and optional parameters, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerlake.analytics import queries as analytics
from tickerlake.bronze import queries as bronze
from tickerlake.gold import queries as gold
from tickerlake.models import queries as models
from tickerlake.plans import queries as plans
from tickerlake.silver import queries as silver
from tickerlake.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, bronze, silver, gold, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
