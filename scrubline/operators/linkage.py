"""Finds the known patient behind messages that lost their id.

A message and a patient are compared by name, place and disease: these are the
same, near each other, different, or one is missing.  City and postcode count
together as a place, because a move changes both.  How much each outcome counts is
learned from the data without known answers.  How often two unrelated people
agree follows from how common the values are; how often records of one person
agree is fitted by expectation-maximisation, in which every message belongs to
one of the known patients, all equally likely beforehand, or to nobody known.
Only pairs that share a name and one more value, postcode and disease, or a rare
name are compared, so the work follows the number of plausible pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OTHER, MISSING, NEAR, SAME = range(4)
VALUES = ("name", "city", "postcode", "disease")
# What is compared, and the value that makes it the same.
FIELDS = {"name": "name", "place": "postcode", "disease": "disease"}
# Texts that stand for no value.
PLACEHOLDERS = ("", "unknown")
# Names that differ by at most this many letters are near each other.
NAME_EDITS = 2
MAX_STEPS = 25
SETTLED = 1e-3


def comparable_values() -> list[Column]:
    """The record's fields in a form that ignores case, spacing, titles and punctuation; NULL where they say nothing."""
    name = F.regexp_replace(F.lower("PatientName"), r"^\s*\p{L}+\.\s|[^\p{L}]+", "")
    code = F.regexp_replace(F.lower("PostCode"), "[^a-z0-9]+", "")
    values = {
        "name": name,
        "city": F.trim(F.lower("City")),
        "postcode": F.when(code.rlike("^[a-z]+[0-9]+[a-z]?[0-9][a-z]{2}$"), code),
        "disease": F.trim(F.lower("Disease")),
    }
    return [F.when(~v.isin(*PLACEHOLDERS), v).alias(f) for f, v in values.items()]


def _outward(postcode: Column) -> Column:
    return F.left(postcode, F.length(postcode) - 3)


def _levels() -> list[Column]:
    either = lambda *tests: F.coalesce(F.greatest(*tests), F.lit(False))
    equal = {v: F.col(v) == F.col(f"_{v}") for v in VALUES}
    near_name = F.levenshtein("name", "_name", NAME_EDITS) >= 0
    same_town = either(equal["city"], _outward(F.col("postcode")) == _outward(F.col("_postcode")))
    name = F.when(equal["name"], SAME).when(near_name, NEAR).when(equal["name"].isNull(), MISSING)
    place = F.when(equal["postcode"], SAME).when(same_town, NEAR).when(F.coalesce(equal["postcode"], equal["city"]).isNull(), MISSING)
    disease = F.when(equal["disease"], SAME).when(equal["disease"].isNull(), MISSING)
    return [level.otherwise(OTHER).alias(f) for f, level in zip(FIELDS, (name, place, disease), strict=True)]


def _other_side(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({v: f"_{v}" for v in VALUES})


def candidate_pairs(lost: DataFrame, known: DataFrame, message: Sequence[str], patient: str, least: float) -> DataFrame:
    """``*message, patient`` and the level of every field, for all pairs that can reach a probability of ``least``.

    A name alone makes a pair where few patients carry it: of more than
    ``1 / least`` who agree in nothing else, none is likely enough.  A patient whose records changed over time is compared by the version that
    agrees best.
    """
    named = known.where("name IS NOT NULL")
    rare = named.select("name", patient).distinct().groupBy("name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= 1 / least)
    patients = _other_side(named.join(rare.select("name", F.lit(True).alias("_rare")), "name", "left"))
    same = {v: F.col(v) == F.col(f"_{v}") for v in VALUES}
    by_name = lost.join(patients, same["name"] & (F.col("_rare") | same["city"] | same["postcode"] | same["disease"]))
    by_place = lost.join(_other_side(known), same["postcode"] & same["disease"])
    compared = reduce(DataFrame.union, [met.select(*message, patient, F.struct(*_levels()).alias("_levels")) for met in (by_name, by_place)])
    return compared.groupBy(*message, patient).agg(F.max("_levels").alias("_levels")).select(*message, patient, "_levels.*")


def chance_agreement(known: DataFrame, patient: str) -> dict[str, dict[int, float]]:
    """How often two different patients reach each level.

    Equal values are counted over all pairs of patients, from the number who
    have each value.  Near ones are counted over random pairs, about one for
    every record.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(v).alias("value")) for f, v in FIELDS.items()])).alias("v")
    holders = known.select(patient, values).select(patient, "v.*").dropna().distinct().groupBy("field", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    equal = {r["field"]: r for r in holders.groupBy("field").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs"), F.sum("n").alias("all")).collect()}

    bins = F.lit(max(1, known.count()))
    deal = lambda salt: F.pmod(F.xxhash64(F.lit(salt), patient, *VALUES), bins).alias("_bin")
    others = _other_side(known.select(F.col(patient).alias("_patient"), *VALUES, deal(2)))
    random = known.select(patient, *VALUES, deal(1)).join(others, "_bin").where(F.col(patient) != F.col("_patient")).select(*_levels())
    met = random.agg(*[F.count(F.when(F.col(f) != MISSING, 1)).alias(f"{f}_all") for f in FIELDS], *[F.count(F.when(F.col(f) == NEAR, 1)).alias(f"{f}_near") for f in FIELDS]).first()
    found = {}
    for f in FIELDS:
        pairs, n = (equal[f]["pairs"], equal[f]["all"]) if f in equal else (0.0, 0.0)
        same, near = (pairs + 1) / (n * max(n - 1, 0) + 2), (met[f"{f}_near"] + 1) / (met[f"{f}_all"] + 2)
        found[f] = {SAME: same, NEAR: near, OTHER: max(1 - same - near, 0.01)}
    return found


def _odds(level: Callable[[str], Column], weigh: Callable[[str, int], float], known: float, n_patients: int) -> Column:
    """The odds of a pair with these levels, before the other pairs of its message count."""
    weight = F.lit(math.log(known / n_patients))
    for f in FIELDS:
        weight += F.when(level(f) == SAME, weigh(f, SAME)).when(level(f) == NEAR, weigh(f, NEAR)).when(level(f) == OTHER, weigh(f, OTHER)).otherwise(0.0)
    return F.exp(weight)


def alike_messages(pairs: DataFrame, message: Sequence[str]) -> DataFrame:
    """``patterns, messages``: how many messages have the same number of pairs at each combination of levels.

    The fit treats such messages alike, so it reads this far smaller table.
    A message has as many ``patterns`` as there are combinations at most.
    """
    counted = pairs.groupBy(*message, *FIELDS).agg(F.count(F.lit(1)).alias("n"))
    patterns = counted.groupBy(*message).agg(F.sort_array(F.collect_list(F.struct(*FIELDS, "n"))).alias("patterns"))
    return patterns.groupBy("patterns").agg(F.count(F.lit(1)).alias("messages"))


def link_records(lost: DataFrame, known: DataFrame, message: Sequence[str], patient: str, store: Callable[[DataFrame], DataFrame], least: float = 0.5) -> DataFrame:
    """``*message, patient, probability``: the most likely patient of every message in ``lost``.

    Both tables hold :func:`comparable_values`.  Messages without a patient of
    at least ``least`` probability give no row.  ``store`` keeps the compared
    pairs, which are read more than once.
    """
    n_lost, n_patients = lost.count(), known.select(patient).distinct().count()
    chance = chance_agreement(known, patient)
    pairs = store(candidate_pairs(lost, known, message, patient, least))
    agree = {f: {SAME: 0.9, NEAR: 0.05, OTHER: 0.05} for f in FIELDS}
    share = 0.5
    weigh = lambda f, level: math.log(agree[f][level] / chance[f][level])
    alike = alike_messages(pairs, message).persist()
    sums = [F.sum(F.when(F.col(f) == level, F.col("probability"))).alias(f"{f}{level}") for f in FIELDS for level in (OTHER, NEAR, SAME)]
    for _ in range(MAX_STEPS if n_lost and n_patients else 0):
        odds = lambda pattern: pattern["n"] * _odds(lambda f: pattern[f], weigh, share, n_patients)
        every = F.aggregate("patterns", F.lit(0.0), lambda total, pattern: total + odds(pattern))
        each = alike.select("messages", every.alias("_every"), F.explode("patterns").alias("_pattern"))
        probability = F.col("messages") * odds(F.col("_pattern")) / (F.col("_every") + (1 - share))
        fit = each.select("_pattern.*", probability.alias("probability")).agg(F.sum("probability").alias("all"), *sums).first()
        before, share = share, min(max((fit["all"] or 0.0) / n_lost, 1e-6), 1 - 1e-6)
        for f in FIELDS:
            found = {level: (fit[f"{f}{level}"] or 0.0) + 0.1 for level in (OTHER, NEAR, SAME)}
            agree[f] = {level: n / sum(found.values()) for level, n in found.items()}
        if abs(share - before) < SETTLED:
            break
    alike.unpersist()
    scored = pairs.withColumn("_odds", _odds(F.col, weigh, share, max(1, n_patients)))
    every = F.sum("_odds").over(Window.partitionBy(*message))
    scored = scored.withColumn("probability", F.col("_odds") / (every + (1 - share)))
    best = scored.groupBy(*message).agg(F.max(F.struct("probability", patient)).alias("_best"))
    return best.select(*message, f"_best.{patient}", "_best.probability").where(F.col("probability") >= least)


def link_accuracy(links: DataFrame, truth: DataFrame, message: Sequence[str], patient: str) -> DataFrame:
    """One row: ``messages`` with a known answer, ``precision`` of their links and ``recall``."""
    answers = truth.select(*message, F.col(patient).alias("_true")).join(links, list(message), "left")
    right = F.count(F.when(F.col(patient) == F.col("_true"), 1))
    return answers.agg(F.count(F.lit(1)).alias("messages"), F.try_divide(right, F.count(patient)).alias("precision"), F.try_divide(right, F.count(F.lit(1))).alias("recall"))
