import re

from corespan.llm import queries, urls


def judged(url, rules, otherwise="allow"):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({c: c + 32 for c in range(65, 91)}), found[2]) if found else ("", "")
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.action if best else otherwise


def test_all_pages(spark, small):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    rows = queries.url_verdicts(spark, small).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        assert tuple(r)[1:] == judged(pages[r.page_id], queries.URL_RULES)


def test_odd_addresses(spark):
    given = [None, "", "no scheme.org/", "http://EXAMPLE.org", "http://EXAMPLE.org/", "http://example.org/es/x?y#z",
             "x://a.example.org/en/123", "http://notexample.org.com/fr/", "http://com/de/", "http://a.com/de", "http://org?/",
             "a://b://c.org/", "http://a.com/fr/\nde/", "http://a.com/fr/" + "x" * 50000] * 2
    pages = spark.createDataFrame([(i % 9, u, "old") for i, u in enumerate(given)], "page_id long, url string, rule string")
    rows = urls.judge(pages, queries.URL_RULES, "block").collect()
    assert len(rows) == len(given)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url, queries.URL_RULES, "block")


def test_wildcards_and_no_rules(spark):
    pages = spark.createDataFrame([("http://a.net/x/1/ads/2",), ("http://a.net/x/1/2",)], "url string")
    rules = [urls.Rule("block", "a.net", "/x/*/ads/")]
    assert {r.url[-5:]: r.verdict for r in urls.judge(pages, rules).collect()} == {"ads/2": "block", "x/1/2": "allow"}
    assert {r.verdict for r in urls.judge(pages, []).collect()} == {"allow"}
    assert urls.judge(pages.limit(0), rules).collect() == []
