"""Column expressions shared by the operators: JSON decoding, text cuts,
value roll-ups and repeatable random draws.  All of them are built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation."""

from scrubline.functions.json import (
    record_json,
    utf8_text,
    json_array_elements,
    strip_bom,
)
from scrubline.functions.text import cut_outcome, first_section, is_cut_unchanged
from scrubline.functions.lookup import invert_groups, rollup_expr
from scrubline.functions.draws import draw_index, draw_from

__all__ = [
    "record_json",
    "utf8_text",
    "json_array_elements",
    "strip_bom",
    "first_section",
    "is_cut_unchanged",
    "cut_outcome",
    "invert_groups",
    "rollup_expr",
    "draw_index",
    "draw_from",
]
