"""DuckDB SQL stating what some jobs return, over the input tables registered
as views under their own names.  Used to check the Spark jobs."""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
