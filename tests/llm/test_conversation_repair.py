import hashlib
import itertools
import random
import re

from scrubline.llm.conversation_repair import repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string"


def first_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def tried_repair(turns):
    """(cost, audit, repaired turns) of the best of all edits with at most two insertions in a row."""
    options = []
    for (role, text), fault in zip(turns, first_faults(turns), strict=True):
        extra = fault == "truncated"
        kept = [(extra, "K", (role, text)), (2 + extra, "R", ("user", text)), (2 + extra, "R", ("assistant", text))]
        options += [None, [(3, "D", None), *(kept if fault not in ("blank", "duplicate") else [])]]
    gap = [[(2, "I", (r, "")) for r in roles] for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    choices = [gap if o is None else [[e] for e in o] for o in [*options, None]]
    best = None
    for picked in itertools.product(*choices):
        edits = [e for part in picked for e in part]
        turns_left = [t for _, _, t in edits if t]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns_left)):
            found = sum(c for c, _, _ in edits), "".join(a for _, a, _ in edits), turns_left
            best = found if best is None else min(best, found)
    return best


def stepwise_repair(turns):
    """(cost, audit) of the best edits, from the first turn to the last."""
    steps = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}

    def inserted(best):
        for _ in range(4):
            for p, (c, e) in list(best.items()):
                for q in (steps[r][p] for r in "ua" if p in steps[r]):
                    best[q] = min(best.get(q, (c + 2, e + "I")), (c + 2, e + "I"))
        return best

    best = inserted({0: (0, "")})
    for (role, _), fault in zip(turns, first_faults(turns), strict=True):
        after = {p: (c + 3, e + "D") for p, (c, e) in best.items()}
        if fault not in ("blank", "duplicate"):
            for p, (c, e) in best.items():
                for initial, cost, edit in ((role[:1], 0, "K"), ("u", 2, "R"), ("a", 2, "R")):
                    if (q := steps.get(initial, {}).get(p)) is not None:
                        new = c + cost + (fault == "truncated"), e + edit
                        after[q] = min(after.get(q, new), new)
        best = inserted(after)
    return min(best[p] for p in (0, 3) if p in best)


def made_up_turns(rng, n):
    """Invented turns, many of them faulty."""
    return [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "cut of", " \n", f"{rng.random()}?\n", f"{rng.random()}"])) for _ in range(n)]


def as_rows(conversations):
    return [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(3)
    conversations = {c: made_up_turns(rng, 1 + c % 3) for c in range(90)}
    report, repaired = repair_conversations(spark.createDataFrame(as_rows(conversations), TURNS))
    texts = {}
    for r in sorted(repaired.collect()):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: (r.cost, r.audit, texts.get(r.conv_id, [])) for r in report.collect()}
    assert found == {c: tried_repair(turns) for c, turns in conversations.items()}


def test_long_conversations_are_parsed_in_parts(spark):
    rng = random.Random(4)
    conversations = {c: made_up_turns(rng, 700 * c) for c in (1, 2)}
    report, _ = repair_conversations(spark.createDataFrame(as_rows(conversations), TURNS))
    assert {r.conv_id: (r.cost, r.audit) for r in report.collect()} == {c: stepwise_repair(turns) for c, turns in conversations.items()}
    legal = {"su", "ua", "au"}
    wrong = {c: sum(a[0][0] + b[0][0] not in legal for a, b in zip(turns, turns[1:])) for c, turns in conversations.items()}
    assert {r.conv_id: r.illegal for r in report.collect()} == wrong


def test_report_of_odd_rows(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 6, None, None), (2, None, "user", "Hm"), (None, 1, "user", "Lost.")]
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert found == {
        1: (2, 1, 0, 0, 1, 3, "KKD", digest("user:Hi.\nassistant:Yes.")),
        2: (0, 0, 0, 1, 0, 3, "D", digest("")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert repair_report(spark.createDataFrame([], TURNS), ids.limit(0)).count() == 0
