import hashlib

import pytest

from scrubline import paths
from scrubline.llm import capture_index


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_archives_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()
    holder = {}
    for r in pages:
        if r.html and len(r.html.encode()) >= 1000 and r.page_id is not None:
            holder[r.html] = max(holder.get(r.html, r.page_id), r.page_id)
    want = []
    for r in pages:
        body = (r.html or "").encode()
        to = holder.get(r.html, r.page_id)
        to = None if to == r.page_id or r.page_id is None else to
        want.append((r.page_id, len(body), hashlib.sha1(body).hexdigest(), "response" if to is None else "revisit", to))
    got = capture_index.archived_pages(spark, folder).collect()
    assert sorted(map(str, [tuple(r[:5]) for r in got])) == sorted(map(str, want))


def test_lookup_by_key(spark, monkeypatch):
    # Pages made up for the test.
    monkeypatch.setattr(capture_index, "BLOCK_LINES", 7)
    rows = [(i, f"https://www.site{i % 9}.example.org/a{i % 4}?q=1#top", f"<p>{i}</p>") for i in range(200)] + [(900, None, None)]
    folder = paths.new_workspace(spark, "warc-test")
    directory = capture_index.write_index(capture_index.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), folder)
    index = capture_index.CaptureIndex(folder, directory)
    found = {capture_index.parse_record(m)[2].decode() for m in index.find("org,example,site3,www)/a2?q=1")}
    assert found == {f"<p>{i}</p>" for i in range(200) if i % 9 == 3 and i % 4 == 2}
    assert index.find("org,example,nowhere)/") == []
    assert len(index.find(")")) == 1
