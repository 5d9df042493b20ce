"""Reference SQL (DuckDB dialect) stating what some jobs return, used to
check the Spark plans. Each file is named for the job whose rows it states
and reads the input tables as views named like the tables. Files whose
name starts with ``_`` are shared fragments, pulled in with ``{{_name}}``."""

from __future__ import annotations

import re
from importlib import resources


def _texts() -> dict[str, str]:
    return {
        e.name[:-4]: e.read_text(encoding="utf-8")
        for e in resources.files(__name__).iterdir()
        if e.name.endswith(".sql")
    }


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every non-fragment ``.sql`` file."""
    texts = _texts()

    def expand(sql: str) -> str:
        return re.sub(r"\{\{(_\w+)\}\}", lambda m: expand(texts[m.group(1)]), sql)

    return {name: expand(sql) for name, sql in sorted(texts.items()) if not name.startswith("_")}
