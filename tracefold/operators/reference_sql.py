"""Reference statements of the queries in plain SQL (DuckDB dialect).

Each ``<name>.sql`` file next to this module states what a query returns over
the intake tables ``export_rows``, ``exports`` and ``message_feed``, written
the straightforward way (whole-export windows, no chunking).  They serve as
independent checks of the Spark plans.  Statements that read
``clean_messages`` get the message table inlined as a common table expression.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


# Shared relations that other statements may read, in dependency order.
SHARED = ("sequenced_records", "block_attributes", "clean_messages")


def _uses(body: str, relation: str) -> bool:
    return re.search(rf"\b{relation}\b", body) is not None


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    skip = {"sequenced_records", "block_attributes"}
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f[:-4] not in skip)


def reference_sql(name: str) -> str:
    """Full statement for ``name``, self-contained over the intake tables."""
    body = _strip_comments(_read(name))
    needed: list[str] = []
    pending = [body]
    while pending:
        text = pending.pop()
        for rel in SHARED:
            if rel != name and rel not in needed and _uses(text, rel):
                needed.append(rel)
                pending.append(_strip_comments(_read(rel)))
    if not needed:
        return body
    ctes = ",\n".join(
        f"{rel} AS ({_strip_comments(_read(rel))})" for rel in SHARED if rel in needed
    )
    stripped = body.lstrip()
    if stripped.upper().startswith("WITH "):
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{stripped}"
