import hashlib
import random

import pytest

from scrubline.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """The tree's rows from ``{conv_id: [(role, text), ...]}``, each subtree walked as a whole."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def tree_rows(spark, conversations, **options):
    turns = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return [tuple(r) for r in prefix_tree(spark.createDataFrame(turns, TURNS), ids, **options).select(COLUMNS).collect()]


@pytest.mark.parametrize("small", [2, 5000])
def test_tree_equals_a_walk_of_every_subtree(spark, small):
    # Made-up turns: few texts, so that conversations share prefixes.
    rng = random.Random(5)
    conversations = {c: [(rng.choice("ua"), rng.choice(["é", "yes"])) for _ in range(rng.randrange(6))] for c in range(40)}
    conversations |= {1000 + c: [("u", "long")] * (30 + c) for c in range(3)} | {-7: [], 99: conversations[3]}
    found = tree_rows(spark, conversations, small=small)
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(conversations)


def test_turn_order_nulls_and_clashing_columns(spark):
    rows = [(1, 2, "a", "x", 0), (1, None, None, None, 0), (2, 5, "", "", 0), (2, 6, "a", "x", 0), (None, 1, "u", "lost", 0), (1, 2, "a", "x", 0)]
    found = prefix_tree(spark.createDataFrame(rows, TURNS + ", depth int")).select(COLUMNS).collect()
    assert {tuple(r) for r in found} == plain_tree({1: [("", ""), ("a", "x"), ("a", "x")], 2: [("", ""), ("a", "x")]})


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
