"""Releases that protect single patients."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from scrubline.operators.pseudonyms import pseudonym
from scrubline.operators.release import coarsen_to_k, discrete_laplace, noisy_counts, postcode_area
from scrubline.plans import analyses, jobs

KEY = b"made up for this test only"


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def coarse_postcodes(rows, k):
    """Rows ``(id, postcode, ...)`` with postcodes cut as far as k ids need, in plain Python."""
    area = lambda p: m[0].upper() if (m := re.search("[A-Za-z]+", p)) else None
    ids, areas = defaultdict(set), defaultdict(set)
    for i, p, *_ in rows:
        ids[p].add(i)
    for i, p, *_ in rows:
        if p is not None and len(ids[p]) < k:
            areas[area(p)].add(i)
    new = lambda p: p if p is None or len(ids[p]) >= k else area(p) if area(p) and len(areas[area(p)]) >= k else None
    return Counter((i, new(p), *rest) for i, p, *rest in rows)


@pytest.mark.parametrize("k", [2, 5])
def test_postcodes_are_only_as_coarse_as_needed(spark, k):
    # Made-up postcodes, some without letters.
    rng = Random(k)
    rows = [(rng.randrange(30), rng.choice([None, "", "12", "B1", "B12 3AB", " b12", "b7", f"C{rng.randrange(9)}", f"D{rng.randrange(99)}"]), i % 3) for i in range(150)]
    df = spark.createDataFrame(rows, "id int, PostCode string, _level int")
    found = coarsen_to_k(df, "PostCode", [F.col("PostCode"), postcode_area(F.col("PostCode"))], "id", k)
    assert found.columns == df.columns
    assert multiset(found) == coarse_postcodes(rows, k)


def test_generalised_release_of_the_topic(spark, sf01):
    table = [(r.PatientId, r.PostCode, r.City, r.Disease, r.Region) for r in jobs.batch_deidentify_messages(spark, sf01).collect()]
    found = analyses.generalise_postcodes_to_k(spark, sf01).select("PatientId", "PostCode", "City", "Disease", "Region")
    assert multiset(found) == coarse_postcodes(table, jobs.SMALL_CELL_K)


def test_noise_follows_the_budget():
    rng = Random(7)
    draws = Counter(discrete_laplace(1.0, rng) for _ in range(60_000))
    for z in range(-3, 3):
        low, high = sorted((abs(z), abs(z + 1)))
        near, far = (draws[z], draws[z + 1]) if abs(z) == low else (draws[z + 1], draws[z])
        assert far / near == pytest.approx(2.718281828 ** (low - high), rel=0.12)


def test_noisy_counts_cover_every_cell(spark, sf01):
    rows = spark.createDataFrame([("N", "flu")] * 1000 + [("S", "other"), (None, None)], "Region string, Disease string")
    found = {tuple(r)[:2]: r.patients for r in noisy_counts(rows, ["Region", "Disease"], [("N", "flu"), ("S", "flu")], 1.0, "patients").collect()}
    assert set(found) == {("N", "flu"), ("S", "flu")}
    assert abs(found["N", "flu"] - 1000) <= 25 and abs(found["S", "flu"]) <= 25

    release = analyses.noisy_region_counts(spark, sf01)
    exact = Counter((r.Region, r.Disease.strip(" ").lower()) for r in jobs.latest_patient_records(spark, sf01).collect() if r.Disease)
    first = release.collect()
    assert len(first) == 15 and all(abs(r.patients - exact[r.Region, r.Disease.lower()]) <= 25 for r in first)
    assert multiset(release) == Counter(map(tuple, first))


def test_pseudonyms_are_stable_per_key(spark, sf01):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    names = [r[0] for r in ids.select(pseudonym("id", KEY)).collect()]
    assert names[0] == names[1] != names[2] and names[3] is None
    assert names[0] != ids.select(pseudonym("id", KEY + b"!")).first()[0]
    assert KEY.decode() not in ids.select(pseudonym("id", KEY))._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonym("id", b"short")


def test_pseudonymised_release_joins_back(spark, sf01):
    table = jobs.batch_deidentify_messages(spark, sf01).drop("PatientName")
    release = analyses.pseudonymise_patient_ids(spark, sf01, KEY)
    mapping = table.select("PatientId").distinct().withColumn("Pseudonym", pseudonym("PatientId", KEY))
    assert multiset(release.join(mapping, "Pseudonym").select(table.columns)) == multiset(table)
