"""Reference SQL (DuckDB dialect) that states what several queries return.

Each ``sql/<name>.sql`` file computes one query over the lake tables,
registered as views under their table names.  Shared definitions (the batch
copies, the newest copy per recall and the typed current state) live in
``sql/current_state.sql`` and are spliced in where a file says
``-- include: current_state`` (``-- include: current_state, recursive`` when
the query also defines a recursive CTE, ``... of everything`` when it reads copies
from a CTE of that name).  Tests compare the Spark jobs with these.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
INCLUDE = "-- include: current_state"
INCLUDE_AS_OF = "-- include: snapshot_state"
INCLUDE_EVERYTHING = "-- include: current_state of everything"
INCLUDE_RECURSIVE = "-- include: current_state, recursive"
SNAPSHOT_CUTOFF = "2025-12-31"
_CTE_NAMES = ("batch", "copies", "latest", "silver", "lags")
_INGEST_DATE = "CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)"


def _shared() -> str:
    return (SQL_DIR / "current_state.sql").read_text().strip()


def _snapshot() -> str:
    """The shared definitions over copies ingested up to the cutoff, as ``old_*`` CTEs."""
    body = _shared().removeprefix("WITH").strip()
    for name in _CTE_NAMES:
        body = re.sub(rf"\b{name}\b(?= AS \(|$|\s*WHERE|\s*$)", f"old_{name}", body, flags=re.M)
        body = re.sub(rf"\bFROM {name}\b", f"FROM old_{name}", body)
    body = body.replace(
        "WHERE ends_with(source_key, '.json')",
        f"WHERE ends_with(source_key, '.json') AND {_INGEST_DATE} <= DATE '{SNAPSHOT_CUTOFF}'",
        1,
    )
    return ", " + body


def reference_sql(name: str) -> str:
    return expand((SQL_DIR / f"{name}.sql").read_text())


def expand(text: str) -> str:
    """Splice the shared definitions into one reference query."""
    recursive = "WITH RECURSIVE" + _shared().removeprefix("WITH")
    everything = _shared().removeprefix("WITH").replace("FROM recall_versions", "FROM everything")
    return text.replace(INCLUDE_EVERYTHING, everything).replace(INCLUDE_RECURSIVE, recursive).replace(INCLUDE_AS_OF, _snapshot()).replace(INCLUDE, _shared())


def oracle_queries() -> dict[str, str]:
    return {
        p.stem: reference_sql(p.stem)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if p.stem != "current_state"
    }
