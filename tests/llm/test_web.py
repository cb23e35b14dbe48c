"""URL verdicts and revisits on rows made up for the tests."""

import collections
import datetime as dt
import math
import statistics

import pytest

from voltlens.llm import revisits, url_filter


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    urls = {
        "http://a.com/x": ("com/", "allow"),
        "https://EXAMPLE.com/en/1?q": ("example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://b.net/es/": ("net/es/", "block"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://a.com": (None, None),
        "no scheme": (None, "block"),
        None: (None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages.union(pages)).collect()}
    for i, (url, (rule, verdict)) in enumerate(urls.items()):
        assert found[i].rule == rule
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block"), url
    assert (found[1].host, found[1].path) == ("example.com", "/en/1") and found[7].host == ""
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_model_scores_match_plain_python(spark):
    """The whole way from URLs to verdicts, over counters."""
    good = [f"http://shop{i}.com/cakes/{i}" for i in range(12)]
    bad = [f"http://spam{i}.net/es/{i * i}" for i in range(9)]
    asked = ["http://shop.org/cakes/7", "http://spamspam.org/es/4", "http://x.org", "http://é.org/"]
    pages = spark.createDataFrame(list(enumerate(good + bad + asked)), "page_id bigint, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}

    def grams(url):
        text = "\x02" * 4 + url.partition("://")[2] + "\x03"
        return [text[i : i + 5] for i in range(len(text) - 4)]

    counts = [collections.Counter(g[4 - n :] for url in urls for g in grams(url) for n in range(1, 5)) for urls in (good, bad)]
    contexts = [collections.Counter(g[4 - n : 4] for url in urls for g in grams(url) for n in range(1, 5)) for urls in (good, bad)]

    def likelihood(k, gram):
        p = 1 / 128
        for n in range(1, 5):
            p = (counts[k][gram[4 - n :]] + 2 * p) / (contexts[k][gram[4 - n : 4]] + 2)
        return math.log(p)

    def score(url):
        return statistics.fmean(likelihood(0, g) - likelihood(1, g) for g in grams(url))

    (up, wide), (down, narrow) = ((statistics.fmean(s), statistics.pstdev(s) + 1e-6) for s in ([score(u) for u in urls] for urls in (good, bad)))
    cut = (up * narrow + down * wide) / (wide + narrow)
    for i, url in enumerate(good + bad + asked):
        assert found[i].score == pytest.approx(score(url))
        if url in asked:
            assert found[i].verdict == ("allow" if score(url) >= cut else "block")
    assert (found[21].verdict, found[22].verdict) == ("allow", "block")


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)

    rows = [
        (1, "http://a.org/p", at(0), 200, {"ETag": '"1"', "Content-Type": "text/html"}, "old"),
        (2, "https://A.org:443/p#x", at(30), 200, {"ETag": 'W/"2"', "Age": "1"}, "new"),
        (3, "http://a.org/p", at(2), 304, {"etag": '"1"', "Date": "d", "Content-Type": "no"}, None),
        (4, "http://a.org/p", at(31), 304, {"ETag": '"2"'}, None),
        (5, "http://a.org/p", at(31), 304, {"ETag": '"1"'}, None),
        (6, "http://a.org/p", at(-1), 304, None, None),
        (7, None, at(5), 304, {}, None),
    ]
    schema = "record_id bigint, url string, fetched_at timestamp, status int, headers map<string,string>, body string"
    captures = spark.createDataFrame(rows, schema)
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in found.items()} == {
        3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", 2, None),
        6: ("missing", None, None), 7: ("missing", None, None),
    }
    assert found[3].headers == {"etag": '"1"', "date": "d", "content-type": "text/html"}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0
