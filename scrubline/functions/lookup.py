"""Roll values up into labelled groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Groups = Sequence[tuple[str, Sequence[str]]]


def normalise_groups(mapping) -> list[tuple[str, list[str]]]:
    """Accept ``[(label, members)]``, ``[{"label", "members"}]`` or ``{label: members}``."""
    if mapping is None:
        return []
    if isinstance(mapping, dict):
        items: Iterable = mapping.items()
    else:
        items = mapping
    groups = []
    for item in items:
        if isinstance(item, dict):
            label, members = item["label"], item["members"]
        elif hasattr(item, "asDict"):
            label, members = item["label"], item["members"]
        else:
            label, members = item
        groups.append((label, list(members or [])))
    return groups


def invert_groups(mapping) -> dict[str, str]:
    """Member to label, the earliest group winning for a member listed twice."""
    out: dict[str, str] = {}
    for label, members in normalise_groups(mapping):
        for member in members:
            if member is not None and member not in out:
                out[member] = label
    return out


def rollup_expr(col: Column, mapping, default: str | None) -> Column:
    """Label of the first group whose members contain ``col`` exactly.

    Matching is case-sensitive and untrimmed.  Unlisted values and NULL take
    ``default``.  The groups become a CASE chain of ``IN`` tests, in which
    long lists turn into hash-set lookups.
    """
    groups = [(label, [m for m in members if m is not None]) for label, members in normalise_groups(mapping)]
    fallback = F.lit(default).cast("string")
    expr = None
    for label, members in groups:
        if not members:
            continue
        test = col.isin(*members)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return fallback if expr is None else expr.otherwise(fallback)
