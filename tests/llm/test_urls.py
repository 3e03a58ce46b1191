from urllib.parse import urlsplit

from tidemark.llm.urls import NEWS_RULES, judge_urls

SCHEMA = "page_id long, url string, html string, host string"


def judged(spark, rows, **options):
    pages = spark.createDataFrame([(i, url, html, "other") for i, url, html in rows], SCHEMA)
    return [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, **options).collect()]


def test_longest_rule_wins_on_host_and_subdomains(spark):
    urls = [
        "https://a.example.com/en/1.html", "http://www.example.com/en/2", "HTTP://WWW.Example.COM/en/3?x=/fr/",
        "https://t.example.net/es/4#top", "https://t.example.net/en/5", "https://notexample.com/en/6", "http://b.com",
    ]
    got = {i: rest for i, *rest in judged(spark, [(i, u, "") for i, u in enumerate(urls)])}
    for i, url in enumerate(urls):
        parts = urlsplit(url)
        host = parts.netloc.lower()
        fits = [
            (h + p, v) for v, h, p in NEWS_RULES if ("." + host).endswith("." + h) and parts.path.startswith(p)
        ]
        rule, verdict = max(fits, key=lambda r: len(r[0]), default=(None, "allow"))
        assert got[i] == [host, parts.path, rule, verdict]


def test_odd_rows_are_judged_each_in_its_own_row(spark):
    rows = [(1, None, None), (1, None, None), (None, "no scheme", "x"), (2, "", ""), (3, "x://", None)]
    got = judged(spark, rows)
    assert len(got) == 5 and all(r[1:] == ("", "", None, "allow") for r in got)
    assert judged(spark, []) == []


def test_links_carry_distrust_back_and_trust_forward(spark):
    link = '<a href="http://{}/x">x</a>'.format
    rows = [
        (1, "http://bad.net/es/1", ""),
        (2, "http://farm.org/1", link("BAD.net") + link("bad.net")),
        (3, "http://good.com/1", link("shop.org")),
        (4, "http://shop.org/1", link("bad.net")),
        (5, "http://plain.org/1", "<img src='/local.png'>"),
    ]
    got = {r[0]: r[4] for r in judged(spark, rows)}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_more_links_to_a_blocked_host_weaken_no_verdict(spark):
    link = '<a href="http://{}/x">x</a>'.format
    blocked = [(i, f"http://bad.net/es/{i}", link("plain.org")) for i in range(4)] + [(4, "http://bad.net/about", "")]
    farms = [(10 + i, f"http://farm{i}.org/1", link("bad.net")) for i in range(6)]
    mixed = [(20, "http://press.org/1", link("bad.net") + link("plain.org") + link("other.org")), (21, "http://plain.org/1", "")]
    got = {r[0]: r[4] for r in judged(spark, blocked + farms + mixed)}
    assert {i for i, verdict in got.items() if verdict == "allow"} == {20, 21}
