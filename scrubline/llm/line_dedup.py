"""Removal of lines that repeat an earlier line, exactly or but for one word.

Two lines are near copies when one word inserted, deleted or replaced turns one
into the other.  Every line emits the hashes of all its variants with one word
deleted; near copies share one of these.  Of the lines that share a variant the
earliest is named by an aggregate, so a variant that very many lines share is
never expanded into pairs.

Lines of a corpus rarely have a near copy, and deciding that is cheap: one edit
leaves the first or the last half of a line as it was.  Only lines that share a
half with another line emit their variants; this loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import SPACED_WORD, all_matches, broadcast_if_small, let, positions, save, table


def _halves(words: Column) -> Column:
    """Hashes of both halves, as a line of this length and as one that lost a word."""
    n = F.size(words)

    def of(length: Column) -> list[Column]:
        head = F.floor(length / 2).cast("int")
        tail = length - head
        return [F.xxhash64(length, F.lit(0), F.slice(words, F.lit(1), head)), F.xxhash64(length, F.lit(1), F.slice(words, n - tail + 1, tail))]

    return F.array_distinct(F.array(*of(n), *of(n - 1)))


def _variants(words: Column) -> Column:
    """Hash of the line without its word ``at``, for every word; -1 stands for the whole line."""
    less = F.transform(positions(0, F.size(words) - 1), lambda i: F.struct(F.xxhash64(F.slice(words, F.lit(1), i), F.slice(words, i + 2, F.size(words))).alias("variant"), i.alias("at")))
    return F.concat(F.array(F.struct(F.xxhash64(words).alias("variant"), F.lit(-1).alias("at"))), less)


def within_one_word(a: Column, b: Column) -> Column:
    """Whether at most one word inserted, deleted or replaced turns ``a`` into ``b``."""

    def compare(same: Column) -> Column:
        rest = lambda x, skip: F.slice(x, same + 1 + skip, F.size(x) + 1)
        more = F.size(a) - F.size(b)
        one = F.lit(1)
        return F.when(more == 0, rest(a, one) == rest(b, one)).when(more == 1, rest(a, one) == rest(b, F.lit(0))).when(more == -1, rest(a, F.lit(0)) == rest(b, one)).otherwise(False)

    equal = F.zip_with(F.slice(a, F.lit(1), F.least(F.size(a), F.size(b))), F.slice(b, F.lit(1), F.least(F.size(a), F.size(b))), lambda x, y: x == y)
    at = F.array_position(equal, False).cast("int")
    return let(F.when(at > 0, at - 1).otherwise(F.size(equal)), compare)


def _words_at(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``place, words`` for the lines at ``places`` (``place, h1``); only their documents are split."""
    wanted = places.groupBy("place.id", "place.version").agg(F.collect_list(F.struct("place", "h1")).alias("wanted"))
    wanted = broadcast_if_small(save(wanted, "line-wanted"), 24 + 40 * F.size("wanted"))
    pick = lambda x: F.transform("wanted", lambda w: F.struct(w["place"].alias("place"), w["h1"].alias("h1"), F.get(x, w["place"]["at"]).alias("line")))
    lines = texts.join(wanted, ["id", "version"]).select(F.explode(let(F.split("text", "\n"), pick)).alias("w")).select("w.*")
    words = lines.select("place", "h1", all_matches(F.col("line"), SPACED_WORD).alias("words"))
    return words.filter(F.xxhash64("words") == F.col("h1")).select("place", "words").distinct()


def _near_copies(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Places of lines with an earlier near copy, each line standing for its exact copies."""
    halves = found.select("place", "h1", "h2", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("h1").alias("x"), F.max("h1").alias("y")).filter("x != y").select("half")
    shared = broadcast_if_small(save(shared, "line-halves"), 16)
    likely = halves.join(shared, "half").groupBy("h1", "h2").agg(F.min("place").alias("place"))
    words = save(_words_at(texts, likely.select("place", "h1")), "line-words")

    variants = save(words.select("place", F.explode(let(F.col("words"), _variants)).alias("v")).select("place", "v.*"), "line-variants")
    less = variants.filter("at >= 0")
    earliest = less.groupBy("variant", "at").agg(F.min("place").alias("earlier"), F.count("*").alias("n")).filter("n > 1")
    replaced = less.join(earliest, ["variant", "at"]).filter("place > earlier").select("place", "earlier")
    whole = variants.filter("at < 0").select("variant", F.col("place").alias("other"))
    deleted = less.join(whole, "variant").filter("place != other").select(F.greatest("place", "other").alias("place"), F.least("place", "other").alias("earlier"))
    pairs = replaced.union(deleted).distinct()
    both = pairs.join(words, "place").join(words.select(F.col("place").alias("earlier"), F.col("words").alias("others")), "earlier")
    return both.filter(within_one_word(F.col("words"), F.col("others"))).select("place").distinct()


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """Every row of ``docs`` in ``row``, with ``clean_text`` and ``n_removed``.

    A line goes when an earlier line, by document id and place, equals it or,
    if both have ``min_words`` words, differs in one word; white space does not
    count.  In shorter lines one word is too much of the meaning.  Lines without words stay.  Rows with a NULL id keep all lines, and
    NULL texts stay NULL.  Exact copies of a row, id included,
    are one document and keep the same lines.
    """
    key = [F.col(doc_id).alias("id"), F.xxhash64(text).alias("version")]
    texts = docs.filter(F.col(doc_id).isNotNull()).select(*key, F.col(text).alias("text"))
    lines = texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.select(F.struct("id", "version", "at").alias("place"), "line")

    def hashed(w: Column) -> Column:
        halves = F.when(F.size(w) >= min_words, _halves(w))
        return F.when(F.size(w) > 0, F.struct(F.xxhash64(w).alias("h1"), F.xxhash64(F.lit(1), w).alias("h2"), halves.alias("halves")))

    found = lines.select("place", let(all_matches(F.col("line"), SPACED_WORD), hashed).alias("h")).filter("h IS NOT NULL")
    found = save(found.select("place", "h.*"), "line-hashes")
    repeated = save(found.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1"), "line-repeated")
    copies = found.select("place", "h1", "h2").join(broadcast_if_small(repeated.select("h1", "h2", "first"), 48), ["h1", "h2"]).filter("place > first").select("place")
    removed = copies.union(_near_copies(found, texts)).select("place.*")
    removed = save(removed.groupBy("id", "version").agg(F.collect_set("at").alias("gone")), "line-removed")
    removed = broadcast_if_small(removed, 48 + 4 * F.size("gone"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *key).join(removed, ["id", "version"], "left")
    left = lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("gone")), lambda i: F.get(x, i))
    body = F.col(f"row.{text}")
    rebuilt = F.when(F.col("gone").isNull(), body).otherwise(let(F.split(body, "\n"), lambda x: F.array_join(left(x), "\n")))
    return rows.select("row", rebuilt.alias("clean_text"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document has."""
    found = remove_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.col("clean_text").alias("text"), "n_removed")
