"""Reference SQL for queries whose result SQL can state, used to test them.

Each ``{name}.sql`` computes, over the tables registered as views under their
own names, the rows that the job of the same name returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
