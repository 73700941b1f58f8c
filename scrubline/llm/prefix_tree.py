"""The tree of shared conversation prefixes, and sums over its subtrees.

Every distinct sequence of first turns is a node; conversations that start with
it are its members.  A node is named by its smallest member and its depth, so
the nodes that one conversation names lie on one path.

Subtree sums come from a centroid decomposition.  A component of the tree is cut
at its centroid, the deepest node with at least half of the component below it.
The centroid's total within the component is added to every node on the path up
to the component's top; the parts that are left are components of their own, at
most half as large.  The number of rounds therefore grows with the logarithm of
the number of nodes, however long a conversation is.  Components of at most
``SMALL`` nodes are cut further inside one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.columns import broadcast_if_small, save
from scrubline.llm.order import digest_pair, in_bins, number_rows, sha256_in_order

SMALL = 5_000
# Conversation ids that are joined to one text before they are hashed.
ID_BLOCK = 1_000
TOP = ["top_conv", "top_depth"]
NODE = ["owner", "depth"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, bytes``: a 128-bit hash of the first ``depth`` turns, for every turn.

    It combines hashes of the turns with their positions, so it can be carried
    over from one part of a long conversation to the next.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = number_rows(turns.select("conv_id", "turn", *digest_pair(role, text), F.octet_length(text).alias("bytes")), "conv_id", "turn", "h1", "h2")
    piece = ["conv_id", "part"]
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*piece).agg(F.min("row").alias("first"))
    starts = starts.select(*piece, F.min("first").over(Window.partitionBy("conv_id")).alias("first"))
    depth = F.col("row") - F.col("first") + 1
    rows = rows.join(starts, piece).select(*piece, depth.alias("depth"), "bytes", *[F.xxhash64(depth, h).alias(h) for h in ("h1", "h2")])
    carried = rows.groupBy(*piece).agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")])
    carried = carried.select(*piece, *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(c) for h, c in (("h1", "a"), ("h2", "b"))])
    so_far = Window.partitionBy(*piece).orderBy("depth")
    joined = rows.join(carried, piece)
    return joined.select("conv_id", "depth", *[F.bit_xor(h).over(so_far).bitwiseXOR(F.col(c)).alias(c) for h, c in (("h1", "a"), ("h2", "b"))], "bytes")


def _memberships(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, owner, above, n_convs, bytes``: the node of every conversation at every depth, 0 included.

    ``owner`` and ``above`` are the smallest members of the node and its parent.
    """
    prefixes = save(_prefixes(turns), "tree-prefixes")
    key = ["depth", "a", "b"]
    nodes = save(prefixes.groupBy(*key).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs")), "tree-nodes")
    deep = prefixes.join(broadcast_if_small(nodes, 40), key)
    ids = conversations.select("conv_id").union(turns.select("conv_id")).dropna().distinct()
    least, n = ids.agg(F.min("conv_id"), F.count("*")).first()
    root = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(least).cast("long").alias("owner"), F.lit(n).alias("n_convs"), F.lit(0).alias("bytes"))
    rows = save(root.union(deep.select(*root.columns)), "tree-rows")
    parents = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("above"))
    return save(rows.join(parents, ["conv_id", "depth"], "left"), "tree-members")


def _nodes(members: DataFrame) -> DataFrame:
    """One row per node with its own values and ``size``, the number of nodes in its subtree.

    A subtree consists of the nodes that its members name, without those that
    its smallest member names further up.
    """
    nodes = members.filter("conv_id = owner").drop("conv_id")
    children = nodes.filter("depth > 0").groupBy(F.col("above").alias("owner"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    named = save(nodes.groupBy("owner").agg(F.count("*").alias("named"), F.min("depth").alias("first")), "tree-named")
    per_member = broadcast_if_small(named.select(F.col("owner").alias("conv_id"), "named"), 16)
    below = members.join(per_member, "conv_id").groupBy(*NODE).agg(F.sum("named").alias("size"))
    below = below.join(named, "owner").select(*NODE, (F.col("size") - F.col("depth") + F.col("first")).alias("size"))
    full = nodes.join(children, NODE, "left").join(below, NODE).withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    return full.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))


def _cut(tree: DataFrame, members: DataFrame) -> DataFrame:
    """One round: every component of ``tree`` is cut at its centroid.

    A centroid keeps no component (``top_conv`` is NULL); its sums are final.
    """
    centres = tree.filter("2 * size >= total").groupBy(*TOP).agg(F.min(F.struct("size", *NODE)).alias("c"))
    centres = save(centres.select(*TOP, F.col("c.size").alias("cut"), F.col("c.owner").alias("centre"), F.col("c.depth").alias("level")), "tree-centres")
    tree = tree.join(broadcast_if_small(centres, 40), TOP)
    asked = tree.filter("depth > level").select(*TOP, "owner", "centre", "level").distinct()
    steps = members.select(F.col("conv_id").alias("owner"), (F.col("depth") - 1).alias("level"), F.col("owner").alias("child"), "above")
    below = asked.join(steps, ["owner", "level"]).filter("above = centre").select(*TOP, "owner", "child")
    tree = tree.join(broadcast_if_small(save(below, "tree-below"), 32), [*TOP, "owner"], "left")
    tree = tree.withColumn("under", F.col("child").isNotNull() & (F.col("depth") > F.col("level")))
    tree = save(tree.withColumn("is_centre", (F.col("owner") == F.col("centre")) & (F.col("depth") == F.col("level"))), "tree-cut")

    totals = tree.filter("under OR is_centre").groupBy(*TOP).agg(F.sum("leaves").alias("add_leaves"), F.sum("saved").alias("add_saved"))
    totals = save(centres.join(totals, TOP), "tree-totals")
    path = members.join(broadcast_if_small(totals.withColumnRenamed("centre", "conv_id"), 56), "conv_id").filter("depth BETWEEN top_depth AND level")
    tree = tree.drop("cut").join(path.select(*NODE, "cut", "add_leaves", "add_saved"), NODE, "left")
    add = lambda name: (F.col(f"sum_{name}") + F.coalesce(f"add_{name}", F.lit(0))).alias(f"sum_{name}")
    top = lambda own, old: F.when(F.col("under"), own).when(~F.col("is_centre"), F.col(old)).alias(old)
    size = F.col("size") - F.coalesce("cut", F.lit(0))
    return save(tree.select(*NODE, "above", size.alias("size"), "leaves", "saved", add("leaves"), add("saved"), top(F.col("child"), TOP[0]), top(F.col("level") + 1, TOP[1])), "tree-round")


def _cut_small(rows: pd.DataFrame) -> pd.DataFrame:
    """Cuts whole small components, given together, down to single nodes."""
    rows = rows.sort_values("depth", kind="stable")
    names = list(zip(rows["owner"], rows["depth"], strict=True))
    at = {name: i for i, name in enumerate(names)}
    tops = list(zip(rows["top_conv"], rows["top_depth"], strict=True))
    parent = [-1 if name == top else at[above, name[1] - 1] for name, top, above in zip(names, tops, rows["above"], strict=True)]
    own = list(zip(rows["leaves"].tolist(), rows["saved"].tolist(), strict=True))
    sums = [list(x) for x in zip(rows["sum_leaves"].tolist(), rows["sum_saved"].tolist(), strict=True)]
    parts: dict = {}
    for i, top in enumerate(tops):
        parts.setdefault(top, []).append(i)
    waiting = list(parts.values())
    while waiting:
        part = waiting.pop()  # parents come before their children
        size = dict.fromkeys(part, 1)
        for i in reversed(part[1:]):
            size[parent[i]] += size[i]
        centre = next(i for i in reversed(part) if 2 * size[i] >= len(part))
        group = {}
        for i in part:
            up = group.get(parent[i])
            group[i] = centre if i == centre else i if up == centre else up if up is not None else -1
        below = [own[i] for i in part if group[i] != -1]
        total = [sum(x) for x in zip(*below, strict=True)]
        i = centre
        while i in size:
            sums[i] = [a + b for a, b in zip(sums[i], total, strict=True)]
            i = parent[i]
        left: dict = {}
        for i in part:
            if i != centre:
                left.setdefault(group[i], []).append(i)
        waiting += left.values()
    return rows[NODE].assign(n_leaves=[s[0] for s in sums], saved_tokens=[s[1] for s in sums])


def subtree_sums(nodes: DataFrame, members: DataFrame, small: int = SMALL) -> DataFrame:
    """``owner, depth, n_leaves, saved_tokens`` of every node."""
    root = nodes.filter("depth = 0").first()
    start = {TOP[0]: root and root["owner"], TOP[1]: 0, "sum_leaves": 0, "sum_saved": 0}
    tree = save(nodes.select(*NODE, "above", "size", "leaves", "saved", *[F.lit(v).cast("long").alias(c) for c, v in start.items()]), "tree-start")
    settled = []
    while True:
        large = save(tree.dropna(subset=TOP[:1]).groupBy(*TOP).agg(F.count("*").alias("total")).filter(F.col("total") > small), "tree-large")
        if large.isEmpty():
            break
        large = broadcast_if_small(large, 24)
        settled.append(tree.join(large, TOP, "left_anti"))
        tree = _cut(tree.join(large, TOP), members)
    for rest in settled:
        tree = tree.unionByName(rest)
    final = tree.filter(F.col(TOP[0]).isNull()).select(*NODE, "sum_leaves", "sum_saved")
    cut = in_bins(tree.dropna(subset=TOP[:1]), TOP, _cut_small, "owner long, depth long, n_leaves long, saved_tokens long")
    return cut.union(final)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, small: int = SMALL) -> DataFrame:
    """A row for every node of the tree of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent
    (NULL for the root, which stands for no turns); ``n_convs`` counts members,
    ``n_children`` children and ``n_leaves`` the childless nodes of the subtree.
    ``saved_tokens`` counts the bytes of text that the subtree's conversations
    need not store again.  ``ends_sha256`` tells which conversations end at the
    node: it digests their ids, ascending and joined by commas.

    Turns follow their number, NULL first; turns that share one follow in an
    order that their content decides, and repeated rows are turns of their own.
    A NULL role or text is empty.  Rows without a conversation are left out.
    ``conversations`` adds ids (``conv_id``) that may have no turns.  Without
    any conversation there is no node.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").dropna(subset=["conv_id"])
    known = turns if conversations is None else conversations
    members = _memberships(turns, known.select(F.col("conv_id").cast("long").alias("conv_id")))
    nodes = save(_nodes(members), "tree-values")
    ends = members.groupBy("conv_id").agg(F.max(F.struct("depth", "owner")).alias("end")).select("conv_id", "end.*")
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    digests = sha256_in_order(blocks.withColumn("ids", F.concat_ws(",", F.col("ids").cast("array<string>"))), NODE, ["block"], "ids", ",")
    full = nodes.join(subtree_sums(nodes, members, small), NODE).join(digests, NODE, "left")
    return full.select(
        F.col("owner").alias("conv_id"),
        "depth",
        F.col("above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
