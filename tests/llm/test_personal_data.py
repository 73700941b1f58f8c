import hashlib

import pytest

from scrubline.llm import personal_data
from tests.llm.plain import base_spans

# Numbers, addresses and keys below are made up for the test.
TEXTS = [
    None,
    "",
    "a.b@c.d_e@f.gh@i.j x@y @z.q a@b. ..@--.-.",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.002.03.4 1.2.3",
    "4539 1488 0343 6467 and 4539148803436467-1 5500005555555559 12 34",
    "+1 (017) 555-7713, +44 20 7946 0958. +1 +123 +1234567890123456",
    "𝒳é 1.2.3.4 " + "9 " * 300 + "me@example.org",
    "Pay to IBAN DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432, not DE88 3704 0044 0532 0130 00.",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" sum 04dbebab91ab85687d33eeaaf9ac699e1188f962 12',
    " ".join(f"u{i}@ex{i}.com +1 (017) 555-{1000 + i}" for i in range(900)),
    "a" * 9_000 + " " + "1" * 9_000 + "+" + "(" * 9_000,
]


def named(spans):
    return ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{s}:{e}" for s, k, e in spans)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(TEXTS)], "text string, spans int")
    rows = personal_data.find_personal_data(docs).select("row.spans", "spans").collect()
    for r in rows:
        assert [(s.start, s.kind, s.end) for s in r[1] if s.kind < 4] == base_spans(TEXTS[r[0]])
    extra = {i: [(TEXTS[i][s.start : s.end], s.kind) for s in found if s.kind >= 4] for i, found in rows}
    assert extra[7] == [("DE89 3704 0044 0532 0130 00", 4), ("GB82WEST12345698765432", 4)]
    assert [k for _, k in extra[8]] == [5]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_equals_plain_matching(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id is None, r.doc_id or 0, hashlib.sha256(named(base_spans(r.text)).encode()).hexdigest()) for r in docs)
    got = personal_data.personal_data_report(spark, folder).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.base_sha256) for r in got) == want
    assert all(sum(getattr(r, f"n_{k}") for r in got) for k in ("email", "ip", "card", "phone", "secret"))


def test_counts_of_every_kind(spark, tmp_path):
    # Made up: several kinds in one text, in another order than the kinds have.
    texts = ["+44 20 7946 0958 then a@b.org, c@d.org and 10.0.0.1", "4539148803436467, 10.0.0.1 10.0.0.2 e@f.org", "1.1.1.1", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.personal_data_report(spark, str(tmp_path)).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone")
    assert [tuple(r) for r in rows.collect()] == [(2, 1, 0, 1), (1, 2, 1, 0), (0, 1, 0, 0), (0, 0, 0, 0)]


def test_context_words_are_whole_words(spark):
    # Made up: a sum of a file, and the same number as a key.
    number = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    texts = {f"monkey {number}": 0, f"api_key={number}": 1, f"KEYS: {number}": 1, "x" * 10 + "key" + " " * 37 + number: 0, "x " + "key" + " " * 30 + number: 1}
    rows = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["row"].text: len(r.spans) for r in rows} == texts


def test_credentials(spark):
    # Made up in the published forms; none was ever issued.
    found = ["AKIA" + "Q7" * 8, "ghp_" + "a1B" * 12, "AIza" + "x-_9Z" * 7, "xoxb-" + "12-ab" * 4, "eyJhbGciOiJ9.eyJzdWIiOiIxIn0" + "z" * 9000 + ".c2lnbmF0dXJl", "-----BEGIN RSA PRIVATE KEY-----"]
    others = ["AKIA" + "Q7" * 7, "xAKIA" + "Q7" * 8, "ghp_short", "eyJhbGciOiJ9.rest", "-----BEGIN PUBLIC KEY-----"]
    docs = spark.createDataFrame([(f"see {t} .",) for t in found + others], "text string")
    rows = personal_data.find_personal_data(docs).collect()
    got = [r["row"].text[s.start : s.end] for r in rows for s in r.spans if s.kind == 6]
    assert sorted(got) == sorted(found)


def test_no_documents(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "text string")).count() == 0
