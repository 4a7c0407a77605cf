"""Reference SQL (DuckDB dialect) that states what a query returns, used to test the queries.

``layers.sql`` defines the silver and gold layers as common table expressions over the
landing tables (registered as views under their names); each ``<query>.sql`` selects from them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "tradelake.plans.sql"


def available() -> list[str]:
    names = []
    for entry in resources.files(_PACKAGE).iterdir():
        if entry.name.endswith(".sql") and entry.name != "layers.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def with_layers(body: str) -> str:
    """A statement selecting from the silver and gold layer expressions."""
    layers = resources.files(_PACKAGE).joinpath("layers.sql").read_text(encoding="utf-8")
    return layers.rstrip() + "\n" + body


def statement(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    return with_layers(resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8"))
