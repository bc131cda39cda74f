"""DuckDB SQL that states what each query returns, one file per query.

These are independent statements of the results over the delivered tables
(registered as views under their own names), used to test the Spark jobs.
``{{name}}`` in a statement stands for the rows of another one.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"({load(other[1])})", text)
