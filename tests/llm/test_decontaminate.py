import pytest

from scrubline.llm import decontaminate
from tests.llm.plain import contamination


def judged(docs, items):
    from pyspark.sql import functions as F

    found = decontaminate.find_contamination(docs, items)
    return found.select("row.*", "n_words", "n_hit", F.size("items").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("sha"), "contaminated")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_equals_a_scan_of_all_windows(spark, request, which):
    folder = request.getfixturevalue(which)
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect() if r[0] is not None]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted(((r.doc_id is None, r.doc_id or 0, *c) for r, c in zip(docs, contamination([r.text for r in docs], items), strict=True)))
    got = decontaminate.contamination_report(spark, folder).collect()
    assert sorted((r[0] is None, r[0] or 0, *r[1:]) for r in got) == want
    assert any(r.n_hit for r in got)


def test_short_items_repeats_and_odd_rows(spark):
    # Texts made up for the test.
    run = " ".join(f"w{i}" for i in range(30))
    items = [(1, run), (2, "Alpha beta"), (3, "x " * 20), (4, "one two three four five six seven eight nine"), (5, None), (6, "..."), (7, "solo"), (8, run), (9, "a b c d e")]
    texts = [None, "", "x " * 100, "say ALPHA, beta. and " + "x " * 12, "intro " + run + " end", " ".join(run.split()[5:18]), " ".join(run.split()[5:17]), "solo", "zero one two three four five six seven eight nine ten", "a b c d", "a b c d e a b c d e", "x " * 50 + run + " x" * 14, "solo"]
    docs = spark.createDataFrame([(i % 12, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, k1 string")
    got = judged(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = [(i % 12, t or "", *c) for (i, t), c in zip(enumerate(texts), contamination(texts, items), strict=True)]
    assert sorted((r[0], r[1] or "", *r[3:]) for r in got) == sorted(want)
    assert {r.k1 for r in got} == {"n"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in judged(docs, none).collect()] == [False]
    assert judged(docs.limit(0), none).count() == 0
