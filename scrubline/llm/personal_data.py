"""Personal data: patterns propose spans, checksums confirm them, context scores them.

Every kind has a pattern, a check on the matched text and context words.  A
span starts from its kind's score; a passed checksum and a context word just
before the span raise it.  Kinds whose form is proof enough are always kept,
the others only from ``MIN_SCORE`` on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import all_matches, let, positions, table

MIN_SCORE = 0.8
CONTEXT_CHARS = 40
BLOCK = 256
# Published forms of cloud access keys, repository, chat and web tokens, and the first line of a private key.
CREDENTIAL = (
    r"(?<![A-Za-z0-9_-])(?:AKIA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36}|AIza[A-Za-z0-9_-]{35}|xox[abprs]-[A-Za-z0-9-]{10,}+"
    r"|eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+|-----BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----)(?![A-Za-z0-9_])"
)
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Luhn check: from the right, every second digit counts double, less 9 above 9."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(match: Column) -> Column:
    """Mod-97 check of an account number: the first four characters go last, A is 10 to Z 35."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, 5, 1000), F.substring(plain, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(add(a, c))) == 1


def card(match: Column) -> Column:
    # The length check comes first, so that endless digit runs are never summed.
    return let(digits_of(match), lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    check: Callable[[Column], Column]
    context: str
    score: float
    always: bool = True


# Patterns use possessive repeats and start a match only where a run starts (or where the last
# match ended), so they take linear time on any text and still find the leftmost matches.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), "e?mail|contact|write", 0.9),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "ip|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13}(?:[ -]?[0-9])*+", card, "card|visa|credit|payment", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(digits_of(m)).between(10, 15), "(?:tele)?phone|call|tel|mobile|fax", 0.7),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", mod97, "iban|account|bank|konto|compte|cuenta", 0.8, False),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-f]{32,64}(?![A-Za-z0-9])", lambda m: F.lit(True), "tokens?|secrets?|(?:api)?keys?|passwords?|passwd|bearer", 0.4, False),
    Kind("credential", CREDENTIAL, lambda m: F.lit(True), "tokens?|secrets?|keys?", 0.9, False),
)


def running_sums(values: Column) -> Column:
    """For every position, the sum of the values before it, in linear time."""
    add = lambda a, x: a + x
    total = lambda x: F.aggregate(x, F.lit(0), add)
    blocks = F.transform(positions(0, F.ceil((F.size(values) - 1) / BLOCK).cast("int")), lambda b: total(F.slice(values, b * BLOCK + 1, BLOCK)))
    before = lambda s: F.transform(s, lambda x, b: total(F.slice(s, F.lit(1), b)))
    block = lambda i: F.floor(i / BLOCK).cast("int")
    return let(
        let(blocks, before),
        lambda starts: F.transform(values, lambda x, i: F.get(starts, block(i)) + total(F.slice(values, block(i) * BLOCK + 1, i % BLOCK))),
    )


def before(gap: Column) -> Column:
    """The last characters of ``gap``, without a word that the cut would halve."""
    return F.when(F.length(gap) <= CONTEXT_CHARS, gap).otherwise(F.regexp_replace(F.right(gap, F.lit(CONTEXT_CHARS)), "^[A-Za-z]+", ""))


def kind_spans(text: Column, number: int, kind: Kind) -> Column:
    """Spans of one kind as structs of start, kind number, end (exclusive) and score."""
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,score:double>>")

    def place(found: Column) -> Column:
        def spans(gaps: Column, starts: Column) -> Column:
            def one(m: Column, i: Column) -> Column:
                gap = F.get(gaps, i)
                start = F.get(starts, i) + F.length(gap)
                near = F.lower(before(gap)).rlike(rf"(?<![a-z])(?:{kind.context})(?![a-z])")
                ok = F.coalesce(kind.check(m), F.lit(False))
                score = F.when(ok, kind.score + F.when(near, 0.5).otherwise(0.0)).otherwise(-1.0)
                return F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + F.length(m)).alias("end"), score.alias("score"))

            least = 0.0 if kind.always else MIN_SCORE
            return F.filter(F.transform(found, one), lambda s: s["score"] >= least)

        lengths = lambda gaps: F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))
        located = let(F.split(text, kind.pattern), lambda gaps: let(let(lengths(gaps), running_sums), lambda starts: spans(gaps, starts)))
        return F.when(F.size(found) == 0, empty).otherwise(located)

    return let(all_matches(text, kind.pattern), place)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` in ``row`` beside ``spans``, sorted by start and kind.

    Positions count code points.  NULL and empty texts have no spans.  Spans
    of one kind never overlap; those of different kinds may.  Repeated rows
    are judged alike, each for itself.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[kind_spans(body, i, k) for i, k in enumerate(KINDS)])
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.sort_array(found).alias("spans"))


def written(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_of(kind: int) -> Column:
    """Number of spans of one kind."""
    # The function takes one argument only: Spark would pass a span's position as a second one.
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [count_of(i).alias(f"n_{k.name}") for i, k in enumerate(KINDS)]
    return found.select("row.doc_id", *counts[:4], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), *counts[4:])
