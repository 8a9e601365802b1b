"""DuckDB statements that state what some jobs return, used to test them.

Each file is named for the job it restates and reads the same tables,
registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of `name`.sql."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
