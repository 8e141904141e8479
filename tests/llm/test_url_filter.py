"""The hostnames in this file are synthetic test data."""

import re
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from skysift.llm import url_filter
from skysift.llm.url_filter import SITE_RULES, UrlRule, filter_urls, run_url_filter
from tests.compare import dataset_path
from tests.llm.corpus import collect_by_id, get_executed_plan, with_conflicting_columns


def reference_url_match(url):
    """Return the URL's host, path, longest matching rule and that rule's verdict."""
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in SITE_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def url_match_fields(row):
    assert row.verdict in ("allow", "block")
    return row.host, row.path, row.rule, row.rule and row.verdict


def pages(spark, rows):
    return spark.createDataFrame(rows, "url string, spam boolean")


def test_dataset_matches_reference_without_python_udfs(spark):
    results_df = run_url_filter(spark, dataset_path("sf0.01"))
    page_rows = pq.read_table(f"{dataset_path('sf0.01')}/pages.parquet").to_pylist()
    expected = {page["page_id"]: reference_url_match(page["url"]) for page in page_rows}
    assert {
        page_id: url_match_fields(row)
        for page_id, row in collect_by_id(results_df, "page_id").items()
    } == expected
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(results_df))


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://example.org?next=/es/",
        "HTTP://WWW.Example.ORG/es/Ä#/en/1",
        "http://É.ORG/ES/",
        "http://notexample.org/es/",
        "http://example.org:80/es/",
        "http://example.org/en/1\nx/{n}//",
        "a?b://org/://com/de/",
        "http://x.com/de/" + "deep/" * 5000,
    ]
    pages_df = pages(spark, [(url, None) for url in urls * 2])
    pages_df = with_conflicting_columns(pages_df, "host", "rule", "shape", "purity")
    results = filter_urls(pages_df, SITE_RULES).collect()
    assert len(results) == 2 * len(urls)
    assert all(url_match_fields(row) == reference_url_match(row.url) for row in results)


def test_pattern_tree_generalises_paths_merges_siblings_and_blocks_spam(spark):
    rows = [
        (f"http://a.test/tag/{word}{'x' * n}", True)
        for word in "abcd"
        for n in range(5)
    ]
    rows += [(f"http://a.test/news/{n}.html", n == 0) for n in range(30)]
    rows += [
        (f"http://b.test/{lang}/page/{n}", False)
        for lang in ("de", "en")
        for n in range(9)
    ]
    rows += [
        (f"http://b.test/{lang}/ad/{n}", True)
        for lang in ("de", "en")
        for n in range(4)
    ]
    rows += [(f"http://b.test/shop/ad/{n}", False) for n in range(40)]
    rows += [(f"http://c.test/few/{n}", True) for n in range(3)]
    expected = {
        "http://a.test/tag/unseen": ("/tag/*", "block"),
        "http://a.test/news/999.html": ("/news/{n}.html", "allow"),
        "http://b.test/en/ad/77": ("/{de..en}/ad/{n}", "block"),
        "http://b.test/de/page/77": ("/{de..en}/page/{n}", "allow"),
        "http://b.test/shop/ad/77": ("/shop/ad/{n}", "allow"),
        "http://c.test/few/77": ("/few/{n}", "allow"),
        "http://d.test/tag/0a1b2c3d-4e5f-6789": ("/tag/{id}", "allow"),
        "http://a.test/tag/kept": ("/tag/*", "allow"),
    }
    pages_df = pages(spark, rows + [(url, None) for url in expected])
    results = collect_by_id(
        filter_urls(pages_df, [UrlRule("allow", "a.test", "/tag/k")], col("spam")),
        "url",
    )
    assert {
        url: (results[url].template, results[url].verdict) for url in expected
    } == expected


def test_block_takes_precedence_for_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/xy")]
    assert (
        filter_urls(pages(spark, [("x://a.test/xy", None)]), rules).first().verdict
        == "block"
    )


def test_spam_path_prefix_is_blocked_at_any_depth(spark):
    templates = {
        "a.test/blog/2024/05/17": "/blog/{n}/{n}/{n}/*",
        "b.test" + "/x" * 300: "/x" * 300 + "/*",
        "c.test" + "/x" * 5: "/x" * 5 + "/*",
    }
    rows = [
        (f"http://{prefix}/post{'s' * n}", True)
        for prefix in templates
        for n in range(12)
    ]
    rows += [(f"http://c.test{'/x' * depth}/about", False) for depth in range(5)]
    rows += [
        (f"http://d.test/w/x/y/z/{segment}/{n}", True)
        for segment in "pq"
        for n in range(5)
    ]
    expected = {
        f"http://{prefix}/unseen": (template, "block")
        for prefix, template in templates.items()
    }
    expected["http://d.test/w/x/y/z/p/77"] = "/w/x/y/z/{p..q}/{n}", "block"
    expected["http://b.test/x/x"] = "/x/x", "allow"
    pages_df = pages(spark, rows + [(url, None) for url in expected])
    results = collect_by_id(filter_urls(pages_df, [], col("spam")), "url")
    assert {
        url: (results[url].template, results[url].verdict) for url in expected
    } == expected


def test_deep_paths_without_branches_need_no_extra_passes(spark):
    rows = [
        ("http://a.test" + "/loop" * depth, None) for depth in (*range(1, 40), 5000)
    ]
    with mock.patch.object(
        url_filter, "_descend", wraps=url_filter._descend
    ) as descend_spy:
        results = filter_urls(pages(spark, rows), []).collect()
    assert descend_spy.call_count == 1
    assert len(results) == len(rows) and all(
        row.template == row.path for row in results
    )


def test_pattern_tree_is_trained_on_dataset_labels(spark, tmp_path):
    suffixes = ["", "/", ".html", "#top", "?page=2", "?next=/25"]
    hosts = ["poor.test", "toxic.test", "good.test", "unlabelled.test"]
    urls = [f"http://{hosts[n // 50]}/en/{n}{suffixes[n % 6]}" for n in range(200)]
    urls += [None, "http://good.test/about", "http://good.test/en/" + "9" * 30]
    labels = [(n, int(n >= 50), int(50 <= n < 100)) for n in range(150) if n % 50 < 36]
    labels += [(2, 1, 0), (None, 0, 1)]
    df = spark.createDataFrame(list(enumerate(urls, 100)), "page_id long, url string")
    df.write.parquet(f"{tmp_path}/pages.parquet")
    df = spark.createDataFrame(labels, "doc_id long, quality long, toxic long")
    df.write.parquet(f"{tmp_path}/labels.parquet")
    results = sorted(run_url_filter(spark, str(tmp_path)).collect())
    assert [row.verdict for row in results] == ["block"] * 100 + ["allow"] * 103
    assert {row.purity for row in results[:100]} == {31 / 34, 7 / 10}


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), []).collect() == []
