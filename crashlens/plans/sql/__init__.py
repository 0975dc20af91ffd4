"""Plain-SQL statements of what some analyses return.

Each ``<name>.sql`` file states, over views named after the crash tables
(units, persons, charges, damages, endorsements, restrictions, feed_lines), the
rows that the analysis of the same name returns.  They are written the direct
way - joining raw rows, de-duplicating products - and serve as an independent
check of the DataFrame plans, which reach the same rows by cheaper routes.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the analyses that have a SQL statement."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """The SQL text stating what analysis ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
