"""SQL statements of job results, one ``sql/<job>.sql`` file per job.

Each statement is written against the raw tables registered as views under
their own names, independently of the DataFrame code, and states what the
job returns. Shared common table expressions live in ``sql/<name>.part.sql``
and are spliced in where a statement writes ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources


def _folder():
    return resources.files("paycadence.plans") / "sql"


def statements() -> dict[str, str]:
    items = {p.name: p.read_text() for p in _folder().iterdir() if p.name.endswith(".sql")}
    parts = {n[: -len(".part.sql")]: t.strip() for n, t in items.items() if n.endswith(".part.sql")}
    out = {}
    for name, text in sorted(items.items()):
        if name.endswith(".part.sql"):
            continue
        out[name[:-4]] = re.sub(r"\{\{(\w+)\}\}", lambda m: parts[m.group(1)], text)
    return out
