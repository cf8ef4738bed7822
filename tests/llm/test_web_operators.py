"""Url rules, WARC records and vector search, on rows made up for the tests."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide import workspace
from eventide.llm import url_rules, vector_search, warc_derivatives


def test_longest_fitting_rule_wins(spark):
    urls = ["http://WWW.example.com/en/1", "http://m.example.com/en/?q", "https://x.org/en/", "http://a.net/es/#t", None, "example.com/en/",
            "http://example.com", "http://notexample.com/en/", "http://example.com./en/", "http://net/fr/", ""]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, part string")
    rules = spark.createDataFrame(url_rules.CRAWL_RULES, "host string, path string, verdict string")
    rows = url_rules.judge_urls(spark, pages, rules).orderBy("page_id").collect()
    assert [r.rule for r in rows] == [
        "www.example.com/en/", "example.com/en/", None, "net/es/", None, None, None, "com/", None, "net/fr/", None]
    assert [r.verdict for r in rows][:4] == ["allow", "block", "allow", "block"] and rows[4].host == rows[5].path == ""
    assert url_rules.judge_urls(spark, pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(urls)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=6).tolist() for _ in range(60)] + [[1.0] * 6] * 9 + [None, [float("nan")] * 6, [None] * 6]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    x = np.floor(256 * np.array(vectors[:69])).astype(int)
    expected = []
    for q in range(0, 69, 10):
        score = x @ x[q]
        best = [v for v in np.lexsort((np.arange(69), -score)) if v != q][:5]
        expected += [(q, n + 1, v, score[v]) for n, v in enumerate(best)]
    found = vector_search.search_exact(spark, table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.search_exact(spark, table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("tag", [
    '<svg class="i"/>', "<svg/>", "<noscript>", "<template>", "<svg>", "<svg-icon></svg-icon>", "<style-guide></style-guide>",
    "<svg><style/><svg/><title>no</title><svg>no</svg>no</svg>", "<noscript><style>no</noscript>", "<template><template>no</template>no</template>"])
def test_text_and_links_after_hidden_elements_stay(tag):
    page = f"<p>one</p>{tag}<p>two</p><a href='/x'>three</a><svg>no</svg><noscript>no</noscript><template>no</template><p>four</p><script>no"
    assert warc_derivatives.plain_text(page).split() == ["one", "two", "three", "four"]
    assert warc_derivatives.page_facts(page, "http://h/") == [("outlink", "http://h/x")]


@pytest.mark.parametrize("piece", [
    "<a ", "<a href ", "<title>", "<script ", "<svg ", "<p ", "</title ", "<!-", "<a href='", "<noscript>", "&", "<a x> "])
@pytest.mark.parametrize("end", ["", ">"])
def test_long_pages_of_open_tags_take_no_time(piece, end):
    # Hostile pages made up for the test, of a megabyte each.
    page = piece * (1_000_000 // len(piece)) + end
    start = time.process_time()
    warc_derivatives.plain_text(page), warc_derivatives.page_facts(page, "http://h/")
    assert time.process_time() - start < 5


def test_records_refer_to_their_response_and_form_warc_files(spark):
    page = "<title>T &amp; t</title><script>no()</script><p>One<br>two <a href='/x'>link</a></p>"
    rows = [("1", "<urn:uuid:1>", "http://h/a", "2024-01-01T00:00:00Z", "Server: s\r\nX: y", None, page), ("2", None, None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "id string, record_id string, uri string, date string, headers string, digest string, payload string")
    records = warc_derivatives.derive_records(responses)
    first = {r.record_type: r for r in records.filter("id = '1'").collect()}
    assert first["conversion"].block == "One\ntwo link" and first["conversion"].refers_to == "<urn:uuid:1>"
    assert "title: T & t\r\n" in first["metadata"].block and "outlink: http://h/x\r\n" in first["metadata"].block
    assert "source-header: Server: s\r\n" in first["metadata"].block
    path = workspace.run_folder(spark, "warc-test")
    warc_derivatives.write_warc(records, path, compression="none")
    count = 0
    for row in spark.read.format("binaryFile").load(path).collect():
        data = bytes(row.content)
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert head.startswith(b"WARC/1.0\r\n") and rest[size : size + 4] == b"\r\n\r\n"
            data, count = rest[size + 4 :], count + 1
    assert count == 4
