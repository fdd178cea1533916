"""Named queries: each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries never modify their inputs. A query that runs a job creates a new workspace in the shared folder and
returns the job's output. The ``*_sql`` modules define the equivalent DuckDB SQL, used as a reference in tests.
"""

import inspect
from collections.abc import Callable

from streetgauge.queries import archive, days, feed, maps, means, streams


def list_queries() -> list[Callable]:
    """Return all public functions defined in the query modules."""
    return [
        function
        for module in (feed, archive, means, days, maps, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]
