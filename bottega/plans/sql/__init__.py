"""DuckDB SQL that states, independently of the Spark code, what some jobs return.

Each ``<job>.sql`` file reads the raw tables as views under their own names
(``order_rows``, ``article_rows``, ...) and computes the job's documented
result with the job's default parameters.  Tests run both and compare the rows.

Several jobs sit on the same loaded tables, so their statements share CTE
fragments kept in ``fragments/``.  A line ``--@ name`` in a statement is
replaced by ``fragments/name.sql``; a second word on it replaces ``{source}``
there.  That is the only templating done here.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^--@ (\w+)(?: (\w+))?\s*$", re.MULTILINE)


def _read(*parts: str) -> str:
    return resources.files(__name__).joinpath(*parts).read_text(encoding="utf-8")


def _expand(text: str) -> str:
    return _INCLUDE.sub(lambda m: _expand(
        _read("fragments", f"{m.group(1)}.sql").replace("{source}", m.group(2) or "")), text)


def statement(job: str) -> str:
    """The DuckDB statement of ``job``, with shared fragments inlined."""
    return _expand(_read(f"{job}.sql"))


def jobs() -> list[str]:
    """Names of the jobs that have a statement."""
    folder = resources.files(__name__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
