"""DuckDB SQL that states what some jobs return, over views named after the
input tables. Tests compare each job with its SQL."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL, from the ``.sql`` files beside this module."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
