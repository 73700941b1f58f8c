import random

import numpy as np
import pytest

from scrubline.llm import near_duplicates
from tests.llm.plain import SPACED


def shingled(text, size):
    words = SPACED.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def plainly(docs, size, percent=80):
    """``id: (set size, component)``, comparing every pair of documents."""
    sets = {i: shingled(t, size) for i, t in docs}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                component[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def found(df, size):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_near_duplicates(df, size).collect()}


def test_copies_and_chains(spark):
    # Texts made up for the test: copies, chains of small changes, and texts that share half their words.
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    base = [word() for _ in range(200)]
    texts = [" ".join(base)] * 5
    chain = list(base)
    for _ in range(25):
        chain[rng.randrange(200)] = word()
        chain[rng.randrange(200)] = word()
        texts.append(" ".join(chain))
    texts += [" ".join(base[:100] + [word() for _ in range(100)]) for _ in range(20)]
    texts += ["", None, " \n\t", "one", "ONE", "one two", "É two", "é two", "same " * 300, "same " * 400]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, component_id string")
    for size in (2, 5):
        assert found(df, size) == plainly(docs, size)


@pytest.mark.parametrize("common", [1 << 16, 50, 0])
def test_links_do_not_depend_on_the_leaders(spark, monkeypatch, common):
    # Made up: pages of one template, two thirds alike, and a few that share more; no draw of leaders meets any of them.
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template = words(80)
    texts = [template + words(20) for _ in range(40)]
    for _ in range(4):
        both = template + words(12)
        texts += [both + words(8) for _ in range(3)]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    drawn = near_duplicates._pairs
    monkeypatch.setattr(near_duplicates, "_pairs", lambda *a: drawn(*a).limit(0))
    monkeypatch.setattr(near_duplicates, "COMMON", common)
    want = plainly(docs, 2)
    assert len({c for _, c in want.values()}) == 44
    assert found(spark.createDataFrame(docs, "doc_id long, text string"), 2) == want


@pytest.mark.parametrize("size", [2, 5])
def test_a_sample_of_documents(spark, sf01, size):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").filter("doc_id < 600").select("doc_id", "text").collect()]
    want = plainly(docs, size)
    assert found(spark.createDataFrame(docs, "doc_id long, text string"), size) == want
    assert any(i != c for i, (_, c) in want.items())


def test_rows_without_or_with_shared_ids_stay(spark):
    # Made up: id 1 stands for two texts, which links the copies of both.
    docs = [(1, "a b c d e f"), (1, "g h i j k l"), (2, "a b c d e f"), (3, "g h i j k l"), (None, "a b c d e f"), (None, None)]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 2).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [("1", "1", True), ("1", "1", True), ("2", "1", False), ("3", "1", False), ("None", "None", True), ("None", "None", True)]
    assert near_duplicates.find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    for size, changed in ((1, 1), (140, 3), (140, 60), (5000, 900)):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)])
        differ = sum(int(x).bit_count() for x in (near_duplicates.parities(a) ^ near_duplicates.parities(b)).view(np.uint64))
        assert differ <= 2 * changed
    assert not near_duplicates.parities(a[:0]).any()
