"""Registry of jobs as named queries: functions of (spark, data_dir) that return a flat DataFrame.

A query runs library code on the tables in a data folder with standard parameters. Queries that
write take an optional `output` folder, which defaults to a new one under `spark.checkpoint.dir`.
For queries expressible in plain SQL, `sql/` holds the DuckDB equivalent; see `specification`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from phaselens.plans import (
    analysis,
    building_blocks,
    learning,
    maintenance,
    reports,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in (
            reports,
            maintenance,
            analysis,
            streams,
            learning,
            building_blocks,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
