"""Quality rules with risk-controlled cutoffs.

Fixed base rules reject documents that are too short or mostly repeat
themselves.  Further rules compare a share (symbols, capitals, repeated lines,
repeated words) with a cutoff learned for each stratum from labelled
documents: a cutoff is used only if an exact binomial test shows that it
rejects at most ``risk`` of the good documents, with the error level divided by
the number of tests.  Strata without enough labels get no cutoff and reject
nothing beyond the base rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import SPACED_WORD, all_matches, let, positions, save, table

# Cutoffs tried for every share, strictest first.
CUTOFFS = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more.

    Windows are sorted by their hash and position, which makes equal windows
    neighbours.
    """
    hashed = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    windows = F.sort_array(F.transform(positions(0, F.size(words) - 3), lambda i: F.struct(hashed(i).alias("hash"), i.alias("at"))))

    def repeats(found: Column) -> Column:
        same = lambda x, i: x["hash"] == F.get(found, i)["hash"]
        return F.sort_array(F.transform(F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.get(starts, i + 1) - p))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return let(windows, lambda w: let(repeats(w), covered))


def measures(text: Column) -> Column:
    """Struct of counts over the whole text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    count = lambda c: c.cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = let(
        all_matches(text, SPACED_WORD),
        lambda w: F.struct(
            count(F.size(w)).alias("n_words"),
            count(F.length(F.array_join(w, ""))).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return F.struct(
        words.alias("w"),
        let(lines, lambda x: F.struct(count(F.size(x)).alias("n_lines"), count(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
        count(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
        count(F.length(F.regexp_replace(text, r"[^A-Z]+", ""))).alias("n_capitals"),
    )


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``docs``, or those in ``keep``) beside the measures.

    The input columns stay inside ``row``, so none can clash with a measure.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)])
    found = docs.select(row.alias("row"), measures(F.col(text)).alias("m"))
    found = found.select("row", "m.w.*", "m.l.*", "m.n_symbols", "m.n_capitals")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    shares = {k: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0) for k, (a, b) in SHARES.items()}
    return found.withColumns({"base_failed": failed, **shares})


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms."""
    start = F.struct((n * math.log1p(-p)).alias("term"), F.exp(n * math.log1p(-p)).alias("total"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + math.log(p / (1 - p))
        return F.struct(term.alias("term"), (a["total"] + F.exp(term)).alias("total"))

    return F.aggregate(positions(1, k.cast("int")), start, add, lambda a: a["total"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: Column, doc_id: str = "doc_id", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """For each stratum, the strictest cutoff of every share that passes the test.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good).  ``risk`` bounds the
    good documents lost to all shares together; ``error`` is the chance that
    any bound is wrong.  A share without a passing cutoff is NULL.
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("_id")).distinct()
    held = measured.filter(~F.col("base_failed")).select(F.col(f"row.{doc_id}").alias("_id"), stratum.alias("stratum"), *SHARES).join(good, "_id")
    tries = [(s, c) for s in SHARES for c in CUTOFFS]
    lost = [F.count_if(F.col(s) > c).alias(f"t{i}") for i, (s, c) in enumerate(tries)]
    counts = held.groupBy("stratum").agg(F.count("*").alias("n"), *lost)
    counts = save(counts, "quality-holdout")
    level = error / (len(tries) * max(1, counts.count()))
    each = risk / len(SHARES)

    def passes(i: int) -> Column:
        k = F.col(f"t{i}")
        return (k < F.col("n") * each) & (binomial_cdf(k, F.col("n"), each) <= level)

    best = [F.coalesce(*[F.when(passes(i), F.lit(c)) for i, (s, c) in enumerate(tries) if s == share]).alias(f"max_{share}") for share in SHARES]
    return save(counts.select("stratum", *best), "quality-cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: Column) -> DataFrame:
    """Adds the cutoffs and ``kept``: no base rule and no learned cutoff rejects."""
    found = measured.withColumn("stratum", stratum).join(cutoffs, "stratum", "left")
    over = [F.coalesce(F.col(s) > F.col(f"max_{s}"), F.lit(False)) for s in SHARES]
    rejected = F.col("base_failed")
    for x in over:
        rejected = rejected | x
    return found.withColumn("kept", ~rejected)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows with a NULL or repeated ``doc_id`` are judged like any other; NULL
    text has no words and fails; a NULL language is a stratum of its own.
    """
    stratum = F.coalesce(F.col("row.lang"), F.lit(""))
    measured = save(measure(docs, keep=keep), "quality-measures")
    return judge(measured, choose_cutoffs(measured, labels, stratum), stratum)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), keep=["doc_id", "lang"])
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("row.doc_id", *columns, *SHARES, *[f"max_{s}" for s in SHARES])
