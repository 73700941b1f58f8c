import math

import pytest
from pyspark.sql import functions as F

from scrubline.llm import quality
from tests.llm.plain import quality_counts

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_counts_equal_a_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    got = quality.quality_verdicts(spark, folder).select("doc_id", *COUNTS).collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id is None, r.doc_id or 0, *quality_counts(r.text)) for r in texts)
    assert sorted((r[0] is None, r[0] or 0, *r[1:]) for r in got) == want


def test_odd_texts(spark):
    # Texts made up for the test.
    texts = [None, "", " \n\t ", "a b c a b c", "x\nx\n\nx", "a a a a a", "é𝒳 #* | b", "one two three " * 40]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select(quality.measures(F.col("text")).alias("m")).select("m.w.*", "m.n_symbols", "m.l.n_dup_lines").collect()
    for row, t in zip(got, texts, strict=True):
        n, chars, symbols, dup, again, _ = quality_counts(t)
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_symbols, row.n_dup_lines) == (n, chars, again, symbols, dup)


def test_binomial_cdf(spark):
    rows = [(0, 10), (3, 10), (5, 400), (12, 300)]
    got = spark.createDataFrame(rows, "k long, n long").select(quality.binomial_cdf(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), r in zip(rows, got, strict=True):
        assert r[0] == pytest.approx(sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)))


def test_cutoffs_bound_the_loss_of_good_documents(spark):
    # Made up: 3,000 clean texts, 60 of them with some symbols, and 200 bad texts full of symbols.
    word = F.concat(F.lit("w"), F.col("id").cast("string"), F.lit("x"))
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(word, i.cast("string"), F.when(F.col("id") >= 3000, "####").when(F.col("id") % 50 == 0, "#").otherwise(""))), " ")
    docs = spark.range(3200).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit(1).alias("n_words"))
    labels = spark.range(3200).select(F.col("id").alias("doc_id"), (F.col("id") < 3000).cast("int").alias("quality"))
    judged = quality.apply_quality_rules(docs, labels).select("row.doc_id", "kept", "max_symbol_share")
    kept = {r.doc_id for r in judged.collect() if r.kept}
    assert len(kept & set(range(3000))) >= 0.95 * 3000
    assert not kept & set(range(3000, 3200))
    few = quality.apply_quality_rules(docs, labels.filter("doc_id < 100"))
    assert few.filter("kept").count() == 3200


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert quality.apply_quality_rules(docs, labels).count() == 0


def test_no_labels_leave_the_base_rules(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").limit(0)
    judged = quality.apply_quality_rules(docs, labels)
    assert judged.filter("kept = base_failed").count() == 0 and judged.filter("kept").count() > 0


def test_a_text_of_a_million_characters(spark):
    # Made up: 150,000 different words, the last of which come twice.
    text = " ".join([f"w{i}" for i in range(150_000)] + [f"w{i}" for i in range(149_990, 150_000)])
    got = spark.createDataFrame([(text,)], "text string").select(quality.measures(F.col("text")).alias("m")).select("m.w.*").first()
    assert (got.n_words, got.word_chars, got.n_repeat_words) == quality_counts(text)[:2] + (20,)
