"""Benchmark decontamination by winnowed fingerprints.

A benchmark item is cut into windows of ``WINDOW`` words (a shorter item is one
window).  Of every window only the smallest hash of its word k-grams is kept,
on both sides, so documents and items that share a whole window always share a
fingerprint.  Fingerprints that meet are extended: the full windows are
compared, and every document word inside a shared window counts as hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import all_matches, ascii_lower, broadcast_if_small, let, positions, save, table

WINDOW = 13
# Words are runs of digits, letters and non-ASCII characters.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Shortest window of each class; a class guarantees matches of at least so many words.
CLASSES = (13, 8, 4, 1)


def plain_words(text: Column) -> Column:
    return all_matches(ascii_lower(F.coalesce(text, F.lit(""))), PLAIN_WORD)


def span_hash(words: Column, start: Column, n: int) -> Column:
    """Hash of ``n`` words; the same as that of an array of these words."""
    return F.xxhash64(*[F.get(words, start + i) for i in range(n)])


def window_minima(words: Column, span: int) -> Column:
    """For every run of ``span`` words, the smallest hash of its k-grams."""
    gram = span // 2 + 1
    grams = F.transform(positions(0, F.size(words) - gram), lambda i: span_hash(words, i, gram))
    width = span - gram + 1

    def least(h: Column) -> Column:
        if width == 1:
            return h
        return F.transform(positions(0, F.size(h) - width), lambda i: F.least(*[F.get(h, i + j) for j in range(width)]))

    return let(grams, least)


def fingerprints(words: Column, span: int) -> Column:
    """Winnowed fingerprints: a minimum and the first window that has it.

    In texts that repeat a k-gram a minimum can outlast its k-gram; it is then
    given again for each further window.
    """
    width = span - span // 2

    def changes(m: Column) -> Column:
        marked = F.transform(m, lambda x, i: F.struct(F.lit(span).alias("span"), x.alias("print"), i.alias("start")))
        again = lambda x: x["print"] == F.get(m, x["start"] - width)
        return F.filter(marked, lambda x: (x["start"] == 0) | (x["print"] != F.get(m, x["start"] - 1)) | again(x))

    return let(window_minima(words, span), changes)


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of every item: ``span``, ``print``, ``length``, ``window`` (hash of all its words), ``item``."""

    def cut(words: Column) -> Column:
        n = F.least(F.size(words), F.lit(WINDOW))
        span = F.coalesce(*[F.when(n >= c, F.lit(c)) for c in CLASSES])
        minima = F.coalesce(*[F.when(n >= c, window_minima(words, c)) for c in CLASSES])
        one = lambda m: F.transform(
            positions(0, F.size(words) - n),
            lambda i: F.struct(span.alias("span"), F.get(m, i).alias("print"), n.alias("length"), F.xxhash64(F.slice(words, i + 1, n)).alias("window")),
        )
        return let(minima, one)

    items = benchmark.filter(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string").alias("item"), F.explode(let(plain_words(F.col(text)), cut)).alias("w"))
    return items.select("w.*", "item").filter("span IS NOT NULL").distinct()


def shared_windows(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """``k1, k2`` (identity of a text) with the windows its fingerprints meet."""
    spans = [r[0] for r in windows.select("span").distinct().collect()]
    side = broadcast_if_small(windows, 64)

    def prints(words: Column) -> Column:
        return F.concat(*[fingerprints(words, s) for s in sorted(spans)])

    if not spans:
        prints = lambda words: F.array().cast("array<struct<span:int,print:bigint,start:int>>")
    found = docs.select(*text_key(F.col(text)), F.explode(let(plain_words(F.col(text)), prints)).alias("f")).select("k1", "k2", "f.*")
    met = found.join(side, ["span", "print"])
    return met.groupBy("k1", "k2").agg(F.collect_set(F.struct("span", "start", "length", "window", "item")).alias("met"))


def text_key(text: Column) -> list[Column]:
    """Two hashes that identify a text, whatever its row's id."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def extend(words: Column, met: Column) -> Column:
    """Struct of ``n_hit`` and sorted ``items``: fingerprints extended to whole equal windows."""

    def starts(x: Column) -> Column:
        # The fingerprint stays the minimum for at most as many windows as it has k-grams.
        reach = F.least(x["start"] + x["span"] - 1, F.size(words) - x["length"])
        return F.filter(positions(x["start"], reach), lambda i: F.xxhash64(F.slice(words, i + 1, x["length"])) == x["window"])

    hits = F.filter(F.transform(met, lambda x: F.struct(x["item"].alias("item"), x["length"].alias("length"), starts(x).alias("at"))), lambda x: F.size(x["at"]) > 0)

    def covered(h: Column) -> Column:
        spans = F.array_distinct(F.flatten(F.transform(h, lambda x: F.transform(x["at"], lambda i: F.struct(i.alias("i"), x["length"].alias("n"))))))
        words_hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["i"], s["i"] + s["n"] - 1))))
        return F.struct(F.size(words_hit).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.transform(h, lambda x: x["item"]))).alias("items"))

    return let(hits, covered)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` in ``row``, with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A document is contaminated when hit words make up a twentieth of it or
    more.  NULL or empty texts have no words and are clean; repeated rows and
    repeated or NULL ids are judged by their text alone; items with a NULL id
    or without words are left out.
    """
    windows = save(item_windows(benchmark), "benchmark-windows")
    met = save(shared_windows(docs, windows, text), "benchmark-met")
    met = broadcast_if_small(met, 32 + 96 * F.size("met"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *text_key(F.col(text)))
    words = plain_words(F.col(f"row.{text}"))
    none = F.struct(F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    judged = rows.join(met, ["k1", "k2"], "left").select(
        "row",
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.when(F.col("met").isNull(), none).otherwise(extend(w, F.col("met"))).alias("hit"))).alias("x"),
    )
    judged = judged.select("row", "x.n_words", "x.hit.*")
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit words and benchmark items for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
