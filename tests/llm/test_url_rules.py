import re

import pytest
from pyspark.sql import functions as F

from scrubline.llm import url_rules


def plainly(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [r for r in url_rules.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fit, key=lambda r: (len(r.host), len(r.path)), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_listed_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    got = url_rules.url_verdicts(spark, folder).collect()
    urls = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    plain = [(r.page_id, *plainly(r.url)[:3]) for r in urls]
    assert sorted(map(str, [tuple(r[:4]) for r in got])) == sorted(map(str, plain))
    assert {r.verdict for r in got if r.rule} <= {"allow", "block"}


def test_odd_urls(spark):
    # Addresses made up for the test.
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/x?a#b", "http://example.com/en", "http://a.example.com/en/", "x://net/es/1", "x://my-net/es/", "http://É.Com?x://y.net/es/", "a://b.net/fr/\nq", "://net#/fr/"]
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, host string")
    labels = spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int")
    got = url_rules.filter_urls(pages, url_rules.label_urls(pages, labels)).collect()
    want = sorted((u or "-", "kept", *map(str, plainly(u)[:3])) for u in urls)
    assert sorted((r.row.url or "-", r.row.host, r.host, r.path, str(r.rule)) for r in got) == want


def test_mined_rules_judge_unlisted_urls(spark):
    # Made up: casino hosts are labelled under one ending, and seen under another.
    rules = (url_rules.Rule("casino.net", "/", "block"), url_rules.Rule("news.net", "/", "allow"))
    urls = [(f"http://{h}.{t}/p/{i}", h == "casino", t) for i in range(40) for h in ("casino", "news") for t in ("net", "org")]
    pages, labelled = spark.createDataFrame([u[:1] for u in urls], "url string"), spark.createDataFrame([u[:2] for u in urls if u[2] == "net"], "url string, blocked boolean")
    got = url_rules.filter_urls(pages, labelled, rules).select("host", "verdict").distinct().collect()
    assert {tuple(r) for r in got} == {("casino.net", "block"), ("news.net", "allow"), ("casino.org", "block"), ("news.org", "allow")}
    assert url_rules.filter_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_rules_come_from_document_labels_not_from_the_list(spark):
    # Made up: the list blocks every page of one ending that it knows, but only the documents of one host are bad.
    hosts = {"http://a.net/es/": 1, "http://b.net/de/": 1, "http://pills.org/de/": 0, "http://c.org/en/": 1}
    pages = [(f"{h}{1000 * n + i}.html?page=3", 1000 * n + i, q) for n, (h, q) in enumerate(hosts.items()) for i in range(60)]
    labels = [(d, q, 0) for _, d, q in pages if d % 2] + [(1, None, 0), (None, 0, 1)]
    df = spark.createDataFrame([p[:1] for p in pages], "url string")
    found = url_rules.filter_urls(df, url_rules.label_urls(df, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    got = {tuple(r) for r in found.select("host", "verdict").distinct().collect()}
    assert got == {("a.net", "block"), ("b.net", "allow"), ("pills.org", "block"), ("c.org", "allow")}


def test_number_of_a_document(spark):
    paths = {"/en/7817": 7817, "/en/12.html": 12, "/2/3/": 3, "/en/": None, "": None, "/" + "9" * 30: None}
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    assert {r[0]: r[1] for r in df.select("path", url_rules.document_number(df.path)).collect()} == paths
