import random

import pytest

from strata.llm import url_rules as u


def by_hand(url, rules):
    """Try every rule with a host."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    rest = rest.split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    fits = []
    for r in rules:
        h, s, p = r.text.partition("/")
        if h != "*" and (host == h or host.endswith("." + h)) and path.startswith(s + p):
            fits.append(r)
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best.verdict if best else None


def test_rules_agree_with_trying_them_all(spark):
    rnd = random.Random(3)
    parts = ["http://", "://", "a.", "EXAMPLE.", "example.", "org", "com", "myorg", "/", "/es/", "/en/", "1", "12", "/fr/x", "/de/", "?q=/es/", "#", "é", "\n", ":80"]
    urls = ["".join(rnd.choices(parts[:2], k=1) + rnd.choices(parts, k=rnd.randint(0, 6))) for _ in range(1500)]
    urls += [None, "", "org/", "https://example.org", "https://example.org/", "x://a.example.org/es/?x", "x://example.org/en/19", "x://Org/", "x://b.net/q/ads/1", "x://b.org/q/ads/1"]
    pages = spark.createDataFrame([(i % 900, x, "old") for i, x in enumerate(urls)], "page_id long, url string, host string")
    got = u.judge(pages.withColumn("u", pages.url), ["page_id", "u", "host"]).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule, verdict = by_hand(r.u, u.RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule), r
        assert r.verdict == (verdict or ("block" if r.pattern_rule else "allow"))
    assert {r.pattern_rule for r in got if r.u and r.u.endswith("ads/1")} == {None, "*/*/ads/"}


def test_a_rule_needs_a_word(spark):
    with pytest.raises(ValueError, match="whole word"):
        u.judge(spark.createDataFrame([(1, "x")], "page_id long, url string"), [], (u.Rule("block", "*/a"),))
