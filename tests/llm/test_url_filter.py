from tripstack.llm.queries import URL_RULES
from tripstack.llm.url_filter import filter_urls, host_reputation


def judge(spark, urls, labels=()):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame(list(labels), "page_id long, good boolean")
    return {r.page_id: r for r in filter_urls(pages, outcomes, URL_RULES).collect()}


def test_hosts_paths_and_longest_rules(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/x#y": ("example.net", "/de/x", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "//example.com/de/": ("", "", None, "allow"),
        "x://example.com/de/://b": ("example.com", "/de/://b", "example.com/de/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://w.org/fr/\n2": ("w.org", "/fr/\n2", "org/fr/", "allow"),
        "http://É.org?a": ("É.org", "", None, "allow"),
        "http://": ("", "", None, "allow"),
    }
    found = judge(spark, [*cases, None])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(found.items())] == [*cases.values(), ("", "", None, "allow")]


def test_reputation_is_shared_within_a_domain(spark):
    urls = [f"http://h{i % 9}.{site}/{i}" for site in ("spam.com", "fine.com", "bad.co.uk") for i in range(90)]
    labels = [(i, "fine" in u) for i, u in enumerate(urls) if i % 9]
    found = judge(spark, urls, labels + labels[:5])
    assert {(r.host.split(".", 1)[1], r.verdict) for r in found.values()} == {
        ("spam.com", "block"), ("fine.com", "allow"), ("bad.co.uk", "block")}


def test_rates_are_shrunk_by_evidence(spark):
    rows = [("many.a.com", i < 90) for i in range(100)] + [("one.a.com", False)] + [("new.a.com", None)]
    rates = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert 0.8 < rates["many.a.com"].good_rate < 0.95
    assert 0 < rates["one.a.com"].good_rate < rates["new.a.com"].good_rate
    assert rates["new.a.com"].deviation > 0


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(pages, spark.createDataFrame([], "page_id long, good boolean"), URL_RULES).count() == 0
