"""Ready-made jobs over a folder of tables, one function per job.

Each function takes the session and a folder holding the tables as
``<name>.parquet`` and returns a DataFrame.  Beside the code, ``<job>.sql``
states the same result in plain SQL over the same tables; the tests compare
the two.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
