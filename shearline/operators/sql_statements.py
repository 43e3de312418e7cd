"""Plain-SQL statements of what the queries compute, used to test them.

Each ``<query>.sql`` file, kept beside the code of its query, states one query over the raw sheet
tables (``signups``, ``visits``, ``price_list``, ``monthly_goals``, ``insight_log``...)
in portable SQL; ``staging.sql`` holds the staged sheets and marts they share.  The
statements favour clarity over speed: they are a second, independent statement of the
result, run by an embedded SQL engine in the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "staging"
# Folders holding ``<query>.sql`` files, each beside the code of its queries.
_FOLDERS = (_HERE, _HERE.parent / "plans", _HERE.parent / "streaming")


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in folder.glob("*.sql")}


def available() -> list[str]:
    """Names of the queries that have a plain-SQL statement."""
    return sorted(name for name in _files() if name != _PRELUDE)


def _text(name: str) -> str:
    lines = _files()[name].read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--"))


def statement(name: str, as_of: dt.date) -> str:
    """The full statement for ``name`` with the report day filled in."""
    body = _text(name).strip()
    prelude = _text(_PRELUDE).strip()
    sql = f"WITH RECURSIVE {prelude}\n{body}"
    return sql.replace("{as_of}", as_of.isoformat())
