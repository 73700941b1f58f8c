import pytest

from scrubline.llm import line_dedup
from tests.llm.plain import SPACED


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(docs, min_words=5):
    """Lines kept of each (id, text), comparing every line with all earlier ones."""
    seen, out = [], {}
    for i, text in sorted((d for d in set(docs) if d[0] is not None and d[1] is not None)):
        kept = []
        for line in text.split("\n"):
            words = SPACED.findall(line)
            long = [s for s in seen if len(s) >= min_words] if len(words) >= min_words else []
            if not words or (words not in seen and not any(near(words, s) for s in long)):
                kept.append(line)
            if words:
                seen.append(words)
        out[i, text] = "\n".join(kept)
    return [out.get(d, d[1]) for d in docs]


@pytest.mark.parametrize("min_words", [5, 2])
def test_small_documents(spark, min_words):
    # Lines made up for the test.
    base = "one two three four five six"
    docs = [
        (1, f"{base}\nshort line\n\n{base} seven"),
        (2, f"{base}\nshort line\nzero {base}\none two three four five"),
        (3, "one two THREE four five six\nall of these words are new here\n  one  two three\tfour five six"),
        (4, "all of those words are new here\nall of those words were new here"),
        (5, "a a a a a a\na a a a a\nb a a a a a\na a a b a a a"),
        (6, None),
        (7, ""),
        (None, base),
        (8, base),
        (9, "x y z x y z w\nx y z x y z"),
        (9, "x y z x y z w\nx y z x y z"),
    ]
    df = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, place string")
    got = line_dedup.remove_repeated_lines(df, min_words=min_words).select("row.doc_id", "row.text", "clean_text", "row.place").collect()
    want = [(*d, t, "kept") for d, t in zip(docs, plainly(docs, min_words), strict=True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_short_lines_go_when_repeated(spark):
    # Lines made up for the test.
    docs = [(1, "Heading\n\n- a\none two three four five"), (2, "Heading\n\n- a\none two three four five"), (3, "Headings\n-  a\n- b")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).select("row.doc_id", "clean_text", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, docs[0][1], 0), (2, "", 3), (3, "Headings\n- b", 1)]


def test_a_sample_of_documents(spark, sf01):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").filter("doc_id < 250").select("doc_id", "text").collect()]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: r[1] for r in line_dedup.remove_repeated_lines(df).select("row.doc_id", "clean_text").collect()}
    assert got == {d[0]: t for d, t in zip(docs, plainly(docs), strict=True)}
    assert got != dict(docs)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_rows_stay(spark, request, which):
    folder = request.getfixturevalue(which)
    assert line_dedup.documents_without_repeated_lines(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_no_documents(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
