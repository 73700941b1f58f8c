"""Configured column transforms and the chain that applies them.

A transform step is a mapping with ``name`` (the target column), ``type``
and the parameters its type needs:

* ``Rollup`` writes ``name`` from ``source`` (``City`` unless given) using
  ``mapping``, groups in priority order; unlisted values and NULL take
  ``default`` (the last group's label unless given).
* ``Replace`` overwrites ``name`` with ``new_value``.
* ``RemoveLastSection`` keeps the text of ``name`` before its first space.

Steps run in order, each on the previous result.  Dispatch is on ``type``;
an unknown type raises instead of silently leaving data unmasked.  Callers
can add kinds through ``registry``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.lookup import normalise_groups, rollup_expr
from scrubline.functions.text import first_section

Step = Mapping
TransformFn = Callable[[DataFrame, Step], DataFrame]


class TransformConfigError(ValueError):
    """A transform step cannot be applied."""


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is not NULL.

    Empty strings and NaN are values, so they stay; this is why the filter
    uses ``isNotNull`` rather than ``na.drop``.
    """
    if not columns:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def rollup_values(df: DataFrame, source: str, target: str, mapping, default: str | None = None) -> DataFrame:
    """Append (or replace) ``target`` with the group label of ``source``."""
    _need(df, source)
    groups = normalise_groups(mapping)
    if default is None:
        default = groups[-1][0] if groups else None
    return df.withColumn(target, rollup_expr(F.col(source), groups, default))


def mask_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Overwrite ``column`` with a constant, NULL and empty values included.

    The column keeps its position, or is appended when absent.
    """
    return df.withColumn(column, F.lit(value))


def keep_first_section(df: DataFrame, column: str, sep: str = " ") -> DataFrame:
    """Cut ``column`` to its text before the first ``sep`` (see :func:`first_section`)."""
    _need(df, column)
    return df.withColumn(column, first_section(F.col(column), sep))


def _need(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise TransformConfigError(f"input has no column {column!r}")


def _rollup(df: DataFrame, step: Step) -> DataFrame:
    return rollup_values(df, step.get("source") or "City", step["name"], step.get("mapping"), step.get("default"))


def _replace(df: DataFrame, step: Step) -> DataFrame:
    return mask_constant(df, step["name"], step.get("new_value"))


def _cut(df: DataFrame, step: Step) -> DataFrame:
    return keep_first_section(df, step["name"], step.get("sep") or " ")


# The transform kinds the configuration may name, by type.
DEFAULT_REGISTRY: dict[str, TransformFn] = {
    "Rollup": _rollup,
    "Replace": _replace,
    "RemoveLastSection": _cut,
}


def apply_transforms(df: DataFrame, steps: Sequence[Step], registry: Mapping[str, TransformFn] | None = None) -> DataFrame:
    """Apply ``steps`` in order; an empty list returns ``df`` unchanged."""
    kinds = dict(DEFAULT_REGISTRY)
    if registry:
        kinds.update(registry)
    for step in steps:
        kind = step.get("type")
        if kind not in kinds:
            raise TransformConfigError(f"unknown transform type {kind!r} for column {step.get('name')!r}")
        df = kinds[kind](df, step)
    return df


def steps_from_table(steps_df: DataFrame) -> list[dict]:
    """Transform steps from the configuration table, in ``step_no`` order.

    The table holds a handful of rows and never grows with the data.
    """
    out = []
    for row in sorted(steps_df.collect(), key=lambda r: r["step_no"]):
        step = row.asDict(recursive=True)
        if step.get("mapping") is not None:
            step["mapping"] = [(g["label"], list(g["members"] or [])) for g in step["mapping"]]
        out.append(step)
    return out


def steps_from_config(config: Mapping) -> list[dict]:
    """Transform steps from a ``{"transforms": [...]}`` document.

    A Rollup ``mapping`` may be ``{label: [members]}`` in priority order or a
    list of ``{"label", "members"}`` objects.
    """
    out = []
    for step in config.get("transforms", []):
        step = dict(step)
        if step.get("mapping") is not None:
            step["mapping"] = normalise_groups(step["mapping"])
        out.append(step)
    return out


def rollup_lookup_table(steps_df: DataFrame) -> DataFrame:
    """Member-to-label rows of the Rollup step, computed over the steps table.

    Groups keep their list position; a member listed by several groups takes
    the label of the earliest.  Members are compared exactly.
    """
    groups = (
        steps_df.where(F.col("type") == "Rollup")
        .select("step_no", F.posexplode("mapping").alias("group_no", "grp"))
        .select("step_no", "group_no", F.col("grp.label").alias("label"), F.explode("grp.members").alias("member"))
        .where(F.col("member").isNotNull())
    )
    first_step = steps_df.where(F.col("type") == "Rollup").agg(F.min("step_no").alias("step_no"))
    ranked = groups.join(first_step, "step_no").groupBy("member").agg(
        F.min(F.struct("group_no", "label")).alias("first")
    )
    return ranked.select("member", F.col("first.label").alias("label"))
