"""Named queries and load jobs.

Every public function here takes ``(spark, tables_dir)``: a session and the
folder holding the input tables as ``<name>.parquet``. Some queries also come
with a SQL statement over the same tables (a ``.sql`` file beside the
module) that states what the query returns; :func:`reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement ``<name>.sql`` stored beside the query modules."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all stored SQL statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
