import re

from circlestat.llm.url_reputation import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0])
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def judged(spark, urls):
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    df = spark.createDataFrame(rows, "page_id long, url string, host string")
    return {r.page_id: r for r in judge_urls(df, RULES).collect()}


def test_rules_match_plain_python(spark):
    urls = [None, "", "example.org/es/1", "http://example.org", "https://A.Example.ORG/es/x?y#z",
            "http://notexample.org/es/", "http://example.org/en/17", "http://example.org/en/2",
            "x://y://z.com/de/", "http://b.com/de", "http://É.com/fr/\n/a", "http://com/fr/",
            "http://h.com?/de/", "http://h.org#a", "http://h.org/" + "long/" * 20_000]
    got = judged(spark, urls)
    assert {i: (r.host, r.path, r.rule) for i, r in got.items()} == {
        i: plain(u) for i, u in enumerate(urls)}
    assert all(r.verdict == RULES[r.rule] for r in got.values() if r.rule)
    assert judged(spark, []) == {}


def test_reputation_spreads_from_host_to_domain(spark):
    urls = [f"http://h{i % 9}.bad.com/de/{i}" for i in range(900)]
    urls += [f"http://h{i % 9}.good.com/fr/{i}" for i in range(900)]
    new = ["http://h1.bad.com/en/", "http://new.bad.com/", "http://h1.good.com/en/",
           "http://new.good.com/", "http://elsewhere.net/"]
    got = judged(spark, urls + new)
    assert [got[1800 + i].verdict for i in range(5)] == ["block", "block", "allow", "allow", "allow"]
