"""Near-duplicate documents by HyperMinHash sketches.

A document is its set of word shingles.  The shingles are dealt over
``REGISTERS`` buckets; each register keeps the leading-zero count and
``MANTISSA`` further bits of the smallest hash in its bucket.  Documents that
agree on a whole band of registers are compared: first by the Jaccard estimate
from their registers, corrected for chance collisions, then on the full sets.

Within a band no task compares all pairs.  Equal sets are one node; each node
is compared with one leader per band, and the search is repeated with other
leaders wherever a band still holds several components, until a round adds less
than one link for every ``FEW`` found before.  These rounds join most of a group
cheaply; then all nodes that share a band but no component, and one of their
rarest shingles, as alike sets do, are compared.  So no link depends on the draw
of leaders.

Before two nodes are paired at all, the parities of their shingles in
``64 * WORDS`` bins are compared.  Every bin that differs holds a shingle that
only one of the sets has, so sets with too many such bins cannot be alike.  This
loses no link, and spares the pairs in a large group that only come close.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.llm.columns import SPACED_WORD, all_matches, ascii_lower, broadcast_if_small, let, positions, save, table
from scrubline.llm.components import components

REGISTERS = 240
BAND = 6
MANTISSA = 10
# Chance that registers of different minima agree.
COLLISION = 0.17 / (1 << (MANTISSA - 1))
# Estimates are off by 0.026 on average at a similarity of 0.8; pairs five times that below the bound are not verified.
SLACK = 0.13
# Leader rounds end once a round adds less than one link for so many found; the full comparison finds the rest.
FEW = 100
# Shingles with at least one in so many of all uses are common; there can be no more of them than this.
COMMON = 1 << 16
# 64-bit words that hold the parities of a set's shingles.
WORDS = 8
# Nodes on each side of a block of comparisons.
BLOCK = 500
EMPTY = 0xFFFF_FFFF_FFFF_FFFF


def shingles(text: Column, size: int) -> Column:
    """Hashes of the distinct runs of ``size`` words; a shorter text is one run, no words are none."""

    def cut(words: Column) -> Column:
        runs = F.transform(positions(0, F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)]))
        return F.when(F.size(words) >= size, F.array_distinct(runs)).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))

    return let(all_matches(ascii_lower(F.coalesce(text, F.lit(""))), SPACED_WORD), cut)


@cache
def _lenders() -> np.ndarray:
    """For every register, the order in which it borrows from others when empty."""
    return np.random.default_rng(11).random((REGISTERS, REGISTERS), dtype=np.float32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Compressed registers of a non-empty set of 64-bit hashes, as 16-bit numbers.

    A 16-bit number holds the place of the leading one bit and the mantissa
    behind it, which is how a float stores them too.
    """
    least = np.full(REGISTERS, EMPTY, np.uint64)
    np.minimum.at(least, (hashes % np.uint64(REGISTERS)).astype(np.int64), _mixed(hashes) >> np.uint64(1))
    full = np.flatnonzero(least != EMPTY)
    if len(full) < REGISTERS:
        empty = np.flatnonzero(least == EMPTY)
        least[empty] = least[full[_lenders()[np.ix_(empty, full)].argmin(1)]]
    floats = np.maximum(least, 1).astype(np.float64).view(np.uint64)
    return ((floats >> np.uint64(52 - MANTISSA)) - np.uint64(1023 << MANTISSA)).astype("<u2")


PARITIES = [f"p{i}" for i in range(WORDS)]
SKETCH = T.StructType([*[T.StructField(c, T.LongType()) for c in ("s1", "s2")], T.StructField("registers", T.BinaryType()), *[T.StructField(c, T.LongType()) for c in PARITIES]])


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether each bin holds an odd number of the hashes, as ``WORDS`` 64-bit numbers."""
    odd = np.bincount((_mixed(hashes) >> np.uint64(7)).astype(np.int64) % (64 * WORDS), minlength=64 * WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@F.pandas_udf(SKETCH)
def sketch(sets: pd.Series) -> pd.DataFrame:
    """Two order-free sums that identify the set, its registers and its parities."""
    rows = []
    for s in sets:
        h = np.asarray(s, np.int64).view(np.uint64)
        ids = [int(x.sum(dtype=np.uint64).astype(np.int64)) if len(h) else 0 for x in (_mixed(h), _mixed(h + np.uint64(1)))]
        rows.append((*ids, registers(h).tobytes() if len(h) else None, *parities(h).tolist()))
    return pd.DataFrame(rows, columns=SKETCH.names)


@F.pandas_udf(T.DoubleType())
def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity from registers, corrected for chance collisions."""
    if not len(a):
        return pd.Series([], dtype="float64")
    x, y = (np.frombuffer(b"".join(s), "<u2").reshape(-1, REGISTERS) for s in (a, b))
    return pd.Series(((x == y).mean(1) - COLLISION) / (1 - COLLISION))


def _may_be_alike(x: Column, y: Column, percent: int) -> Column:
    """False only for sets (structs of ``n`` and parities) that cannot be ``percent`` alike."""
    differ = sum((F.bit_count(x[p].bitwiseXOR(y[p])) for p in PARITIES), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (x["n"] + y["n"])


def _band_members(nodes: DataFrame) -> DataFrame:
    """``bucket, node, shape`` for every band in which a node meets another."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda b: F.xxhash64(b, F.substring(F.col("registers"), b * BAND * 2 + 1, F.lit(BAND * 2))))
    members = nodes.select("node", "shape", F.explode(keys).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("x"), F.max("node").alias("y")).filter("x != y")
    return save(members.join(shared.select("bucket"), "bucket"), "near-bands")


def _pairs(members: DataFrame, known: DataFrame | None, salt: int, percent: int) -> DataFrame:
    """``a, b``: nodes with leaders of their bands, where their components differ.

    Leaders are drawn in turn from the nodes that have links and from those
    that have none.  Linked nodes are not compared with unlinked leaders:
    these meet linked leaders themselves, which takes far fewer pairs.
    """
    if known is None:
        named = members.withColumn("component", F.col("node")).withColumn("single", F.lit(True))
    else:
        named = members.join(known, "node", "left").withColumn("single", F.col("component").isNull()).withColumn("component", F.coalesce("component", "node"))

    def leader(i: int) -> Column:
        # The first round draws alike in all bands, so that most nodes of a group meet the same few leaders.
        draw = F.xxhash64("node") if known is None else F.xxhash64("node", "bucket", F.lit(4 * salt + i))
        first = F.col("single") if i % 2 == 0 else ~F.col("single")
        return F.min(F.struct(first.alias("first"), draw.alias("draw"), F.col("node").alias("leader"), F.col("component").alias("c"), F.col("single").alias("single"), F.col("shape").alias("shape")))

    led = named.groupBy("bucket").agg(F.array(*[leader(i) for i in range(1 if known is None else 4)]).alias("l"), F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    met = named.join(led.select("bucket", "l"), "bucket")
    met = met.select("node", "shape", F.explode(F.filter("l", lambda x: (x["c"] != F.col("component")) & (F.col("single") | ~x["single"]))).alias("l"))
    met = met.filter(_may_be_alike(F.col("shape"), F.col("l.shape"), percent))
    return met.select(F.greatest("node", "l.leader").alias("a"), F.least("node", "l.leader").alias("b")).distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are at least ``percent`` similar."""
    side = lambda df, n, v: df.select(F.col("node").alias(n), F.col(v).alias(f"{v}_{n}"))
    likely = pairs.join(side(nodes, "a", "registers"), "a").join(side(nodes, "b", "registers"), "b")
    likely = likely.filter(estimate("registers_a", "registers_b") >= percent / 100 - SLACK).select("a", "b")
    full = likely.join(side(sets, "a", "set"), "a").join(side(sets, "b", "set"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return full.filter(100 * common >= percent * union).select("a", "b")


def _common_shingles(counts: DataFrame, total: int) -> np.ndarray:
    """Shingles with at least ``1 / COMMON`` of all uses, so at most ``COMMON``, from rare to common."""
    rows = counts.filter(F.col("uses") * COMMON >= total).toPandas()
    return rows.sort_values(["uses", "key"])["key"].to_numpy(np.int64)


def _parted(common: np.ndarray) -> Callable[..., Column]:
    """Splits a set into its common shingles, in the order of ``common``, and the others."""
    order = np.argsort(common)
    known = common[order]

    @F.pandas_udf("common array<bigint>, others array<bigint>")
    def parted(sets: pd.Series) -> pd.DataFrame:
        rows = []
        for s in sets:
            at = np.searchsorted(known, s)
            found = np.append(known, 0)[at] == s
            found &= at < len(known)
            rows.append((common[np.sort(order[at[found]])], s[~found]))
        return pd.DataFrame(rows, columns=["common", "others"])

    return parted


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with one row for each of their rarest shingles (``key``, ``at``), of which alike sets share one.

    Sets of ``n`` shingles, sorted from rare to common, that are ``percent``
    alike have their first common shingle before the last ``percent`` of each.
    Only shingles of middling frequency are joined with their counts: those
    used once meet no other set, and the most common ones are a bounded list
    that every task holds, so no task gathers the uses of a hot shingle.
    """
    counts = save(sets.select(F.explode("set").alias("key")).groupBy("key").agg(F.count("*").alias("uses")).filter("uses > 1"), "near-uses")
    total = sets.agg(F.sum(F.size("set"))).first()[0] or 0
    parts = sets.select("node", "component", "shape", F.xxhash64("set").alias("version"), F.size("set").alias("n"), _parted(_common_shingles(counts, total))("set").alias("p"))
    parts = save(parts.select("node", "component", "shape", "version", "n", "p.*"), "near-parts")
    middling = parts.select("node", "version", F.explode("others").alias("key")).distinct().join(counts.filter(F.col("uses") * COMMON < total), "key")
    middling = middling.groupBy("node", "version").agg(F.sort_array(F.collect_list(F.struct("uses", "key"))).alias("s"))
    shared = F.concat(F.coalesce(F.col("s.key"), F.array().cast("array<bigint>")), F.col("common"))
    ordered = parts.join(middling, ["node", "version"], "left").select("node", "component", "shape", "n", shared.alias("shared"))
    single = F.col("n") - F.size("shared")
    first = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1 - single))
    return ordered.select("node", "component", "shape", single.alias("single"), F.posexplode(first).alias("i", "key")).select("key", "node", "component", "shape", (F.col("single") + F.col("i")).alias("at"))


def _across(groups: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all nodes under one key (``key, node, component, shape, at``) whose components differ and that may be alike.

    One of the two lies outside the largest component of the key, so a large
    component is never compared with itself.  Both sides are dealt over blocks.
    """
    sizes = groups.groupBy("key", "component").agg(F.count("*").alias("size"))
    top = sizes.groupBy("key").agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("total")).filter("total > top.size")
    top = top.select("key", F.col("top.component").alias("most"), F.ceil((F.col("total") - F.col("top.size")) / BLOCK).cast("int").alias("rows"), F.ceil(F.col("total") / BLOCK).cast("int").alias("columns"))
    open_groups = save(groups.join(broadcast_if_small(save(top, "near-top"), 32), "key"), "near-open")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    side = lambda name: F.struct("node", "component", "shape", "at").alias(name)
    few = open_groups.filter("component != most").select("key", side("x"), own("rows").alias("row"), every("columns").alias("column"))
    rest = open_groups.select("key", side("y"), own("columns").alias("column"), every("rows").alias("row"))
    common = F.least(F.col("x.shape.n") - F.col("x.at"), F.col("y.shape.n") - F.col("y.at"))
    alike = (100 + percent) * common >= percent * (F.col("x.shape.n") + F.col("y.shape.n"))
    alike &= _may_be_alike(F.col("x.shape"), F.col("y.shape"), percent)
    met = few.join(rest, ["key", "row", "column"]).filter((F.col("x.component") != F.col("y.component")) & alike)
    return met.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def _remaining_pairs(members: DataFrame, known: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: every pair of nodes in open bands that lies in two components and can be alike."""
    named = members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    bands = named.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    held = save(named.join(bands.select("bucket"), "bucket").select("node", "component", "shape").distinct(), "near-held")
    return _across(save(_rare_shingles(sets.join(held, "node"), percent), "near-groups"), percent)


def _links(known: DataFrame) -> DataFrame:
    return known.select(F.col("node").alias("a"), F.col("component").alias("b"))


def find_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, a row for every row of ``docs``.

    ``component_id`` is the smallest id that links reach; ``kept`` marks that
    document.  Texts that are NULL or have no words link with nothing.  Rows
    that share an id count as one document.  Rows with a NULL id have no
    component and are kept.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    cut = rows.select("doc_id", shingles(F.col("text"), size).alias("set"))
    sketched = save(cut.select("doc_id", F.size("set").cast("long").alias("n_shingles"), sketch("set").alias("k")).select("doc_id", "n_shingles", "k.*"), "near-sketches")
    named = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    shape = F.max(F.struct(F.col("n_shingles").alias("n"), *PARITIES)).alias("shape")
    nodes = save(named.groupBy("s1", "s2").agg(F.min("doc_id").alias("node"), F.max("registers").alias("registers"), shape), "near-nodes")
    members = _band_members(nodes)
    active = broadcast_if_small(save(members.select(F.col("node").alias("doc_id")).distinct(), "near-active"), 16)
    sets = rows.join(active, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), shingles(F.col("text"), size).alias("set"))
    sets = save(sets.distinct(), "near-sets")

    # A document id can stand for several sets when rows share it; these are linked through the id.
    links = named.join(nodes.select("s1", "s2", "node"), ["s1", "s2"]).filter("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    known, salt, total, added = None, 0, 0, 1
    while known is None or FEW * added >= max(total, 1):
        new = save(_verified(_pairs(members, known, salt, percent), nodes, sets, percent), "near-links")
        added = new.count()
        total += added
        if known is None or added:
            known = components(new if known is None else _links(known).union(new))
        salt += 1
    last = save(_verified(_remaining_pairs(members, known, sets, percent), nodes, sets, percent), "near-links")
    if not last.isEmpty():
        known = components(_links(known).union(last))
    known = components(links.union(_links(known)))
    joined = sketched.select("doc_id", "n_shingles").join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document by its pairs of words."""
    return find_near_duplicates(table(spark, data_dir, "documents"), size=2)
