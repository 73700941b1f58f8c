"""Messages that lost their id, and the patients behind them."""

from random import Random

import pytest
from pyspark.sql import functions as F

from scrubline.operators.linkage import alike_messages, candidate_pairs, comparable_values, link_accuracy, link_records
from scrubline.operators.messages import legible_id
from scrubline.plans import analyses

RECORD = "PatientName string, City string, PostCode string, Disease string"


def test_ids_that_decoding_rejects_are_read(spark):
    # Made-up payloads, some malformed on purpose.
    payloads = {
        '{"PatientId": "1000001"}': 1000001,
        '{"PatientId": 1000001.0, "patientId": "1000001"}': 1000001,
        '{"patientid": -7}': -7,
        '{"PatientId": "1", "PatientId": "2"}': 2,
        '{"PatientId": "1", "patientId": 2}': None,
        '{"PatientId": "x", "patientId": 2}': 2,
        '{"PatientId": 5335775098}': None,
        '{"PatientId": 1.5}': None,
        '{"PatientId": null, "Other": {"PatientId": 3}}': None,
        '{"PatientId": "12 "}': None,
        '[{"PatientId": 1}]': None,
        "": None,
    }
    rows = spark.createDataFrame([(p, p.encode()) for p in payloads], "text string, value binary")
    assert {r.text: r.id for r in rows.select("text", legible_id(F.col("value")).alias("id")).collect()} == payloads


def test_values_are_compared_in_a_plain_form(spark):
    rows = [(" Dr. ANA O'Neil-Ray ", " York", "yo1 7hh ", "CANCER"), ("96359", "", "Unknown", "Unknown"), (None, None, "YO1", None)]
    found = spark.createDataFrame(rows, RECORD).select(comparable_values())
    assert [tuple(r) for r in found.collect()] == [("anaoneilray", "york", "yo17hh", "cancer"), (None, None, None, None), (None, None, None, None)]


def test_planted_identities_are_found(spark, tmp_path):
    # Made-up patients; each lost record has a changed, missing or misspelt value, and some belong to nobody known.
    rng = Random(2)
    syllables = ["bra", "dun", "fel", "gor", "hab", "kil", "mon", "pes", "tor", "wex"]
    person = lambda: ["".join(rng.choices(syllables, k=4)), rng.choice("ABCDEFGH"), f"Y{rng.randrange(20)} {rng.randrange(10)}AB", rng.choice(["flu", "cold", "gout"])]
    people = {i: person() for i in range(1500)}
    lost, truth = [], []
    for m in range(400):
        patient = rng.randrange(1500)
        record = list(people[patient]) if m % 5 else person()
        change = rng.randrange(5)
        if change == 4:
            record[0] = record[0][:-1]
        elif change:
            record[change] = rng.choice([None, person()[change]])
        lost.append((m, *record))
        truth += [(m, patient)] if m % 5 else []
    lost = spark.createDataFrame(lost, f"message int, {RECORD}").select("message", *comparable_values())
    known = spark.createDataFrame([(i, *p) for i, p in people.items()], f"patient int, {RECORD}").select("patient", *comparable_values())

    def store(df):
        df.write.parquet(f"{tmp_path}/pairs")
        return spark.read.parquet(f"{tmp_path}/pairs")

    links = link_records(lost, known, ["message"], "patient", store)
    accuracy = link_accuracy(links, spark.createDataFrame(truth, "message int, patient int"), ["message"], "patient").first()
    assert accuracy.messages == 320 and accuracy.precision > 0.97 and accuracy.recall > 0.9
    strangers = links.where("message % 5 = 0").count()
    assert strangers <= 4


def test_pairs_share_a_rare_name_or_two_values(spark):
    rng = Random(3)
    values = lambda: [rng.choice([None, *some]) for some in (["ana", "bo", "cy", "di", "eve", "flo"], ["york", "hull"], ["yo17hh", "hu11aa", "hu12bb"], ["flu", "gout"])]
    lost, known = ([(i % n, *values()) for i in range(40)] for n in (40, 15))
    known += [(20, "gil", None, None, None), (21, "gil", "hull", None, None)]
    lost += [(40, "gil", "york", None, None)]
    holders = {name: {p for p, other, *_ in known if other == name} for _, name, *_ in known}
    same = lambda a, b: a is not None and a == b

    def met(a, b):
        name, city, postcode, disease = map(same, a, b)
        return name and (city or postcode or disease or len(holders[a[0]]) <= 2) or postcode and disease

    columns = "name string, city string, postcode string, disease string"
    pairs = candidate_pairs(spark.createDataFrame(lost, f"m int, {columns}"), spark.createDataFrame(known, f"p int, {columns}"), ["m"], "p", 0.5)
    assert sorted((r.m, r.p) for r in pairs.collect()) == sorted({(m, p) for m, *a in lost for p, *b in known if met(a, b)})


def test_the_fit_reads_alike_messages_as_one_row(spark):
    # Even messages have two equal pairs and a weaker one, odd ones a single pair.
    pairs = [(m, 3, 3, 3) for m in range(1000)] + [(m, *levels) for m in range(0, 1000, 2) for levels in ((3, 3, 3), (3, 0, 1))]
    alike = alike_messages(spark.createDataFrame(pairs, "m int, name int, place int, disease int"), ["m"])
    found = sorted(([tuple(p) for p in r.patterns], r.messages) for r in alike.collect())
    assert found == [([(3, 0, 1, 1), (3, 3, 3, 2)], 500), ([(3, 3, 3, 1)], 500)]


@pytest.mark.parametrize("rows", ["lost", "known"])
def test_nothing_to_link(spark, rows):
    some = spark.createDataFrame([(1, "Ana Ray", "York", "YO1 7HH", "flu")], f"id int, {RECORD}")
    lost, known = (some.limit(0) if rows == side else some for side in ("lost", "known"))
    found = link_records(lost.select(F.col("id").alias("m"), *comparable_values()), known.select(F.col("id").alias("p"), *comparable_values()), ["m"], "p", lambda df: df)
    assert found.count() == 0


def test_links_of_the_topic(spark, sf01):
    links = analyses.link_patient_identities(spark, sf01)
    *_, legible = analyses._identities(spark, sf01)
    accuracy = link_accuracy(links, legible, analyses.MESSAGE, "PatientId").first()
    assert accuracy.messages > 100 and accuracy.precision >= 0.95 and accuracy.recall >= 0.8
    assert links.count() == links.select(analyses.MESSAGE).distinct().count()
