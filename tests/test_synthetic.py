"""Repeatable synthetic records and location filtering."""


import pytest

from scrubline.operators.locations import filter_locations, usable_locations
from scrubline.operators.synthetic import DISEASES, NoUsableLocation, generate_records, number_rows
from scrubline.plans import jobs


def test_locations_filter(spark):
    # Made-up postcode-service replies for the test.
    bodies = [
        (1, '{"result": {"country": "England", "admin_district": "Leeds", "postcode": "LS1 1AA"}}'),
        (2, '{"result": {"country": "Wales", "admin_district": null, "postcode": "CF1 1AA"}}'),
        (3, '{"result": {"country": "Scotland", "admin_district": "Perth", "postcode": "PH1 1AA"}}'),
        (4, '{"result": {"country": "england", "admin_district": "X", "postcode": "X1 1AA"}}'),
        (5, '{"result": null}'),
        (6, '{"result": {"country": "England", "admin_district": "Y"'),
        (7, None),
    ]
    df = spark.createDataFrame(bodies, "lookup_id long, body string")
    assert [tuple(r) for r in filter_locations(df).orderBy("lookup_id").collect()] == [(1, "Leeds", "LS1 1AA"), (2, None, "CF1 1AA")]
    assert usable_locations(df).count() == 1


def test_dense_numbering(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k").repartition(7)
    idx = sorted(r["idx"] for r in number_rows(df, "k", buckets=13).collect())
    assert idx == list(range(5000))


def test_generated_records(spark, sf01):
    lookups = spark.read.parquet(f"{sf01}/postcode_lookups.parquet")
    usable = {(r["City"], r["PostCode"]) for r in usable_locations(lookups).collect()}
    rows = generate_records(spark, usable_locations(lookups), 2000, 7).collect()
    assert sorted(r["PatientId"] for r in rows) == list(range(1, 2001))
    assert all(r["PatientName"] and " " in r["PatientName"] for r in rows)
    assert {r["Disease"] for r in rows} == set(DISEASES)
    assert all((r["City"], r["PostCode"]) in usable for r in rows)
    assert len({(r["City"], r["PostCode"]) for r in rows}) > len(usable) // 3


def test_same_seed_same_rows_whatever_the_partitioning(spark, sf01):
    lookups = spark.read.parquet(f"{sf01}/postcode_lookups.parquet")
    a = sorted(map(tuple, generate_records(spark, usable_locations(lookups), 500, 42).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, generate_records(spark, usable_locations(lookups.repartition(5)), 500, 42).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = sorted(map(tuple, generate_records(spark, usable_locations(lookups), 500, 43).collect()))
    assert a == b and a != c


def test_no_usable_location_raises(spark):
    empty = spark.createDataFrame([], "lookup_id long, City string, PostCode string")
    with pytest.raises(NoUsableLocation):
        generate_records(spark, empty, 10)


def test_synthetic_file_and_topic_round_trip(spark, sf01):
    gen = sorted(map(tuple, jobs.generate_records(spark, sf01, 300, 5).collect()))
    assert sorted(map(tuple, jobs.generate_synthetic_patients(spark, sf01, 300, 5).collect())) == gen
    assert sorted(map(tuple, jobs.publish_synthetic_records(spark, sf01, 300, 5).collect())) == gen
