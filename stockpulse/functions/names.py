"""Column-name normalisation for source-system headers.

Header names are a handful of strings known on the driver when a file is
opened, so this is plain Python applied to ``df.columns``.
"""

from __future__ import annotations

import re
from collections import Counter

_OUTSIDE = re.compile(r"[^a-z0-9_]")
_RUNS = re.compile(r"_+")


def clean_column_name(raw: str) -> str:
    """Lower-case, strip, replace characters outside ``[a-z0-9_]`` by ``_``,
    collapse runs of ``_`` and strip ``_`` from both ends.

    ``'Department  Name'`` gives ``department_name`` and ``'Sales $'`` gives
    ``sales``.  Applying the rule twice changes nothing.
    """
    name = raw.lower().strip()
    name = _OUTSIDE.sub("_", name)
    name = _RUNS.sub("_", name)
    return name.strip("_")


def normalize_names(raw_names: list[str]) -> list[str]:
    """Clean every header, raising ``ValueError`` on empty or colliding names."""
    cleaned = [clean_column_name(n) for n in raw_names]
    empty = [raw for raw, c in zip(raw_names, cleaned) if c == ""]
    if empty:
        raise ValueError(f"column names that clean to an empty name: {empty!r}")
    counts = Counter(cleaned)
    collisions = {
        c: [raw for raw, cc in zip(raw_names, cleaned) if cc == c]
        for c, k in counts.items()
        if k > 1
    }
    if collisions:
        detail = "; ".join(f"{c} <- {raws!r}" for c, raws in collisions.items())
        raise ValueError(f"column names collide after cleaning: {detail}")
    return cleaned
