"""Reference SQL for the built-in queries, in the DuckDB dialect.

Each query package stores its statements in a `sql` directory. They define the expected results
without regard to scalability, and tests validate the Spark plans against them. Estimates and models
have no exact result, so their statements return the ground truth used to evaluate them. Common
definitions are in `shared.sql`.
"""

import inspect
from importlib.resources import files

from blocktally.catalogue import Query


def statement(package: str, name: str) -> str | None:
    """Load a package's named SQL statement, or return None if it does not exist.

    The statement reads from views named after the input tables.
    """
    query_file = files(package) / "sql" / f"{name}.sql"
    if not query_file.is_file():
        return None
    shared_file = files("blocktally") / "shared.sql"
    return f"{shared_file.read_text()}SELECT * FROM (\n{query_file.read_text()})"


def get_specification(query: Query) -> str | None:
    """Return the reference SQL for a query's exact result, or None if there is none."""
    return statement(inspect.getmodule(query).__package__, query.__name__)
