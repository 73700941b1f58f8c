"""Repairs the order of roles in conversations by parsing their turns.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  The repair grammar derives it from the turns at
hand: a turn is kept, given another role or deleted, and empty turns may be
inserted anywhere.  Its nonterminals are pairs of states, from what a span
starts with to what it leaves, and its rules are ``(p, q) -> (p, r) (r, q)``, so
it is in Chomsky normal form.  A cell holds the cheapest edits of each
nonterminal over a span, ties going to the least string of edits; single turns
are closed under insertions first.

Cells are combined bottom-up by span length.  With these rules every way to
split a span gives the same cell, so each span is split once, in the middle, and
a conversation of any length is parsed by many tasks in a few passes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.columns import all_matches, save
from scrubline.llm.order import digest_pair, in_bins, number_rows, sha256_in_order

SPAN = 256
SPACES = " \t\n\v\f\r"
# States: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Edits in the order that breaks ties: delete, insert, keep, change the role.  I and R are for user turns, J and S for assistant turns.
DELETED, CHANGED, INSERTED, CUT_OFF = 3, 2, 2, 1
Cell = dict[tuple[int, int], tuple[int, str]]


def _best(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for states, edits in found:
        if states not in cell or edits < cell[states]:
            cell[states] = edits
    return cell


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    return _best(((p, q), (c + d, x + y)) for (p, r), (c, x) in left.items() for (s, q), (d, y) in right.items() if r == s)


@lru_cache(maxsize=None)
def _insertions() -> Cell:
    none = {(p, p): (0, "") for p in range(4)}
    one = {(p, q): (INSERTED, edit) for role, edit in (("u", "I"), ("a", "J")) for p, q in STEPS[role].items()}
    return combine(combine(none | one, none | one), none | one)


@lru_cache(maxsize=None)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn, by its role's initial and its fault."""
    found = [((p, p), (DELETED, "D")) for p in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF * (fault == "truncated")
        for role, cost, edit in ((initial, 0, "K"), ("u", CHANGED, "R"), ("a", CHANGED, "S")):
            found += [(states, (cost + extra, edit)) for states in STEPS.get(role, {}).items()]
    return combine(combine(_insertions(), _best(found)), _insertions())


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its parts, in order."""
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0]


def _illegal(left: str, right: str) -> int:
    return left + right not in ("su", "ua", "au")


SPANS = "conv_id long, span long, first string, last string, illegal long, states array<int>, costs array<long>, edits array<string>"


def _packed(conv_id: int, span: int, initials: list[tuple[str, str]], illegal: int, cells: list[Cell]) -> tuple:
    cell = parse(cells)
    illegal += sum(_illegal(a[1], b[0]) for a, b in zip(initials, initials[1:]))
    return conv_id, span, initials[0][0], initials[-1][1], illegal, [4 * p + q for p, q in cell], [c for c, _ in cell.values()], [e for _, e in cell.values()]


def _parse_turns(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (conv_id, span), part in rows.sort_values("row").groupby(["conv_id", "span"]):
        initials = part["initial"].tolist()
        cells = [turn_cell(i, f) for i, f in zip(initials, part["fault"], strict=True)]
        out.append(_packed(conv_id, span, [(i, i) for i in initials], 0, cells))
    return pd.DataFrame(out, columns=[c.split()[0] for c in SPANS.split(", ")])


def _parse_spans(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (conv_id, above), part in rows.sort_values("span").groupby(["conv_id", "above"]):
        cells = [{divmod(s, 4): (c, e) for s, c, e in zip(*x, strict=True)} for x in zip(part["states"], part["costs"], part["edits"], strict=True)]
        out.append(_packed(conv_id, above, list(zip(part["first"], part["last"], strict=True)), part["illegal"].sum(), cells))
    return pd.DataFrame(out, columns=[c.split()[0] for c in SPANS.split(", ")])


def _parse_all(rows: DataFrame) -> DataFrame:
    """``conv_id, illegal, cost, edits`` from ``conv_id, row, initial, fault``."""
    spans = save(in_bins(rows.withColumn("span", F.floor(F.col("row") / SPAN)), ["conv_id", "span"], _parse_turns, SPANS), "repair-spans")
    while not spans.groupBy("conv_id").count().filter("count > 1").isEmpty():
        wider = spans.withColumn("above", F.floor(F.col("span") / SPAN))
        spans = save(in_bins(wider, ["conv_id", "above"], _parse_spans, SPANS), "repair-spans")
    ends = F.filter(F.arrays_zip("states", "costs", "edits"), lambda x: x["states"].isin(4 * START + START, 4 * START + ASSISTANT))
    best = F.array_min(F.transform(ends, lambda x: F.struct(x["costs"].alias("cost"), x["edits"].alias("edits"))))
    return spans.select("conv_id", "illegal", best.alias("best")).select("conv_id", "illegal", "best.*")


def _faulty(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its first fault: ``blank``, ``duplicate``, ``truncated`` or none."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text")).dropna(subset=["conv_id"])
    rows = number_rows(plain.select("*", *digest_pair(F.col("role"), F.col("text"))), "conv_id", "turn", "h1", "h2")
    same = ["conv_id", "h1", "h2"]
    repeated = rows.groupBy(*same).agg(F.min("row").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = F.when(end == "", "blank").when(F.col("row") > F.col("original"), "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    return rows.join(repeated, same, "left").select("conv_id", "turn", "row", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation of ``turns`` (``conv_id, turn, role, text``), and its repaired turns.

    The report has ``conv_id``; ``gaps``, the turn numbers missing between the
    first and the last; the number of ``blank``, ``duplicate`` and ``truncated``
    turns, each counted by its first fault; ``illegal``, neighbouring turns
    whose roles may not follow each other; and ``cost`` and ``audit`` of the
    cheapest repair.  ``audit`` has a letter for every edit in order: D deletes a
    turn, I inserts one, K keeps one and R changes its role.  Blank and duplicate
    turns must go; a truncated turn that stays costs one more.

    The repaired turns have ``conv_id``, ``role`` and ``text``, in the order of
    ``row, part``.

    Turns follow their number, NULL first; turns that share one follow in an
    order that their content decides.  A NULL role or text is empty; an empty or
    unknown role must be changed or its turn deleted.  Rows without a
    conversation are left out.  No turns give no rows.
    """
    rows = save(_faulty(turns), "repair-turns")
    parsed = save(_parse_all(rows.select("conv_id", "row", "initial", "fault")), "repair-edits")

    faults = ["blank", "duplicate", "truncated"]
    per_turn = rows.groupBy("conv_id", "turn").agg(F.min("row").alias("row"), *[F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in faults])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    counted = save(per_turn.groupBy("conv_id").agg(F.min("row").alias("row"), gaps.alias("gaps"), *[F.sum(f).alias(f) for f in faults]), "repair-counts")
    report = counted.join(parsed, "conv_id").select("conv_id", "gaps", *faults, "illegal", "cost", F.translate("edits", "JS", "IR").alias("audit"))

    # Every turn's edit, with the insertions before it; insertions at the end follow the last turn.
    edits = parsed.join(counted.select("conv_id", F.col("row").alias("start")), "conv_id")
    edits = edits.select("conv_id", "start", F.posexplode(all_matches(F.col("edits"), "[IJ]*[DKRS]|[IJ]+$")).alias("at", "edits"))
    edits = edits.select("conv_id", (F.col("start") + F.col("at")).alias("row"), "edits")
    edited = edits.join(rows.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left")
    single = edited.select("*", F.posexplode(all_matches(F.col("edits"), ".")).alias("part", "edit")).filter("edit != 'D'")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit").isin("I", "R"), "user").otherwise("assistant")
    text = F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text"))
    return report, single.select("conv_id", "row", "part", role.alias("role"), text.alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report for every id of ``conversations``, with a digest of its repaired turns.

    ``repaired_sha256`` digests the lines ``role:text`` in order.  A conversation
    without turns needs no repair.
    """
    report, repaired = repair_conversations(turns)
    lines = repaired.withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = sha256_in_order(lines, ["conv_id"], ["row", "part"], "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return ids.join(report, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")
    )
