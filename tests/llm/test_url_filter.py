"""URL verdicts: host rules, vocabulary and odd addresses."""

from starflow.llm.url_filter import filter_urls

RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("com", "/de/"): "block"}
URLS = {
    "https://a.Example.ORG/es/1?x=casino": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "https://casino.org/": ("casino.org", "/", "org/", "allow"),
    "https://casino.org": ("casino.org", "", None, "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://x.com/DE/1#/de/": ("x.com", "/DE/1", None, "allow"),
    "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
    "http://best-casinos.net/a": ("best-casinos.net", "/a", None, "block"),
    "http://the-casinoville.net/a": ("the-casinoville.net", "/a", None, "allow"),
    "http://the-casino.net/a": ("the-casino.net", "/a", None, "block"),
    "http://free.net/free/FREE": ("free.net", "/free/FREE", None, "allow"),
    "http://free.net/Cheap": ("free.net", "/Cheap", None, "block"),
    "http://h?q=://porn/": ("h", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts(spark):
    rows = [(i, u, "kept") for i, u in enumerate(URLS)] + [(1, "https://casino.org/", "kept"), (None, None, None)]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert len(got) == len(rows)
    want = dict(enumerate(URLS.values())) | {None: ("", "", None, "allow")}
    assert all((r.host, r.path, r.rule, r.verdict) == want[r.page_id] for r in got)
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_long_address(spark):
    row = [(1, "http://a.net/" + "free " * 20000 + "/xxx/")]
    assert filter_urls(spark.createDataFrame(row, "page_id long, url string")).first().verdict == "block"
