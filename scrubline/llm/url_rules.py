"""URL filter: a rule list first, then association rules mined from labelled URLs.

A page's URL names its document by number, and the labels of that document are
the page's.  A URL's tokens are the labels of its host and the words of its
path.  FP-growth finds the token combinations that labelled URLs share; a combination becomes a
rule when enough URLs have it, nearly all of them are blocked and no part of it
is a rule already.  Rules are looked up through an index from a token to the
rules filed under it, whose other tokens are then compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import ascii_lower, broadcast_if_small, save, table

BLOCKED = "verdict=block"


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and the start of a path."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for NULL or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = ascii_lower(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def document_number(path: Column) -> Column:
    """The last number in a path; NULL without one."""
    return F.regexp_extract(path, r"([0-9]++)[^0-9]*+$", 1).try_cast("bigint")


def listed_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The fitting rule with the longest host, then the longest path, as ``host/path`` and verdict."""
    ordered = sorted(rules, key=lambda r: (len(r.host), len(r.path)), reverse=True)
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered])


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels (``h:``) and path words (``p:``); numbers count as one word."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h:"), x))
    words = F.transform(F.split(ascii_lower(path), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), lambda x: F.concat(F.lit("p:"), F.regexp_replace(x, r"^[0-9]+$", "0")))
    return F.filter(F.array_distinct(F.concat(labels, words)), lambda x: F.length(x) > 2)


def label_urls(pages: DataFrame, labels: DataFrame, url: str = "url") -> DataFrame:
    """``url, blocked`` of every page whose document has labels.

    ``labels`` has ``doc_id``, ``quality`` (0 is bad) and ``toxic`` (1 is
    toxic).  Bad and toxic documents are blocked; of several labels one is
    enough.  Labels that are NULL and leave this open do not count.
    """
    blocked = (F.col("quality") == 0) | (F.col("toxic") == 1)
    known = labels.select("doc_id", blocked.alias("blocked")).filter("doc_id IS NOT NULL AND blocked IS NOT NULL")
    known = save(known.groupBy("doc_id").agg(F.bool_or("blocked").alias("blocked")), "url-known")
    numbered = pages.select(F.col(url).alias("url"), document_number(url_parts(F.col(url))[1]).alias("doc_id"))
    return save(numbered.join(broadcast_if_small(known, 16), "doc_id").select("url", "blocked"), "url-labels")


def mine_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.95) -> DataFrame:
    """``rule_id, items, confidence``: least token combinations that mean "blocked".

    ``labelled`` has ``tokens`` and ``blocked``.  ``support`` is the least share
    of labelled URLs with the combination, which also bounds how many rules
    there can be.
    """
    baskets = labelled.select(F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.filter(F.col("consequent")[0] == BLOCKED)
    found = save(found.select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.col("antecedent").alias("items"), "confidence"), "url-rules")
    # A rule says nothing new when part of its tokens is a rule too; correlated tokens give very many of these.
    wider = met_rules(found.select("rule_id", F.col("items").alias("tokens")), found.withColumnRenamed("rule_id", "part"))
    return save(found.join(wider.filter("rule_id != part").select("rule_id"), "rule_id", "left_anti"), "url-rules")


def met_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``sets`` (with ``tokens``) beside each of ``rules`` whose items they all have.

    Every rule is indexed under one of its tokens, so a set meets it at most once.
    """
    index = rules.withColumn("token", F.array_min("items"))
    met = sets.withColumn("token", F.explode("tokens")).join(broadcast_if_small(index, 256), "token")
    return met.filter(F.size(F.array_except("items", "tokens")) == 0).drop("token")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, confidence`` of distinct URLs (``host, path, tokens``) that a mined rule fits."""
    return met_rules(urls, rules).groupBy("host", "path").agg(F.max("confidence").alias("confidence"))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """Every row of ``pages`` in ``row`` with ``host, path, rule, verdict, confidence``.

    The list decides first, then the rules mined from ``labelled`` (``url``,
    ``blocked``); what no rule fits is allowed.  NULL URLs have an empty host
    and path and are allowed.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    mined = mine_rules(labelled.select(url_tokens(*url_parts(F.col("url"))).alias("tokens"), "blocked"))
    open_urls = judged.filter("listed IS NULL").select("host", "path").distinct().withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    matched = save(match_rules(open_urls, mined), "url-matches")
    found = judged.join(matched, ["host", "path"], "left")
    verdict = F.coalesce("listed.verdict", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow"))
    return found.select("row", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"), "confidence")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    found = filter_urls(pages, label_urls(pages, table(spark, data_dir, "labels")))
    return found.select("row.page_id", "host", "path", "rule", "verdict", "confidence")
