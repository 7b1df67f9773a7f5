"""Plain SQL statements of some jobs, for DuckDB over the source tables
registered as views under their names.

They state the same results in the most direct form (window functions,
EXISTS, UNION ALL for roll-ups) and serve as an independent check of the
DataFrame formulations.  ``{name}`` inside a statement inlines another one.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL text of ``name`` with every ``{other}`` placeholder inlined."""
    with open(os.path.join(_DIR, f"{name}.sql")) as fh:
        text = "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))
    known = set(names())
    # Only names of other statements are placeholders; regex counts like \d{4} stay as written.
    return re.sub(r"\{([a-z_]+)\}", lambda m: statement(m.group(1)) if m.group(1) in known else m.group(0), text)
