"""Plain SQL statements of what several jobs compute, over views named like the tables.

They state each result declaratively, so tests can check the Spark jobs against an
independent engine on small tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
