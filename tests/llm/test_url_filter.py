"""Url rules and the spread of blocks over links. All urls and pages are made up for the test."""

import random

from arenaflow.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("com", "/ads/", "block"), ("com", "/ads/", "allow"), ("spam.net", "/", "block")]
PAGES = "page_id long, url string, html string, rule string, address string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "mine", "mine") for i, (u, h) in enumerate(rows)], PAGES)


def judged(spark, rows, **kw):
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark, pages(spark, rows), RULES, **kw).collect()}


def test_longest_rule_wins_on_host_and_subdomains(spark):
    got = judged(
        spark,
        [
            ("http://A.Bad.org/x1?q#f", None),
            ("http://notbad.org/x1", ""),
            ("https://bad.org/y", "<p>"),
            ("http://shop.com/ads/1", None),
            ("http://bad.org", None),
            ("http://spam.net:80/", None),
            ("no url", None),
            (None, None),
            ("http://É.net?a/b", None),
            ("x://u://v/w", None),
        ],
    )
    assert got == {
        0: ("a.bad.org", "/x1", "bad.org/x", "block"),
        1: ("notbad.org", "/x1", "org/", "allow"),
        2: ("bad.org", "/y", "org/", "allow"),
        3: ("shop.com", "/ads/1", "com/ads/", "allow"),
        4: ("bad.org", "", None, "allow"),
        5: ("spam.net:80", "/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("É.net", "", None, "allow"),
        9: ("u:", "//v/w", None, "allow"),
    }


def test_blocks_reach_all_addresses_of_a_page_but_not_allowed_ones(spark):
    rows = [
        ("http://a.net/1", '<link href="/2" rel="canonical">'),
        ("http://a.net/2", "<META http-equiv=refresh content=\"0; url='https://b.net/3?x=1&amp;y=2#top'\">"),
        ("http://b.net/3?x=1&y=2", "<link rel='alternate canonical' href='//spam.net/never-stored'>"),
        ("http://fine.org/4", '<link rel="canonical" href="http://a.net/1">'),
        ("http://c.net/5", '<!-- <link rel="canonical" href="http://a.net/1"> --><link rel="stylesheet" href="http://a.net/1">'),
        ("http://c.net/d/6", '<link rel="canonical" href="7">'),
        ("http://c.net/d/7", '<script>x = \'<link rel="canonical" href="http://a.net/1">\'</script>'),
        ("http://d.net/8", '<link rel="canonical" href="mailto:a@b">' + "<!--" * 50_000),
        ("http://a.net/1", None),
    ]
    got = judged(spark, rows)
    assert [got[i][3] for i in range(9)] == ["block", "block", "block", "allow", "allow", "allow", "allow", "allow", "block"]
    redirects = spark.createDataFrame([("http://c.net/d/7#a", "http://spam.net/"), (None, "http://a.net/1")], "source string, target string")
    got = judged(spark, rows, redirects=redirects)
    assert [got[i][3] for i in range(9)] == ["block", "block", "block", "allow", "allow", "block", "block", "allow", "block"]


def test_chains_and_hubs_match_a_plain_search(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(i, 100) for i in range(101, 160)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(30)]
    name = lambda i: f"http://{'spam' if i in (60, 100, 210) else 'ok'}.net/{i}"
    rows = [(name(a), f'<link rel="canonical" href="{name(b)}">') for a, b in links]
    reached = {60, 100, 210}
    while True:
        more = {x for a, b in links for x in (a, b) if {a, b} & reached} - reached
        if not more:
            break
        reached |= more
    got = judged(spark, rows)
    assert [got[i][3] == "block" for i in range(len(rows))] == [a in reached for a, _ in links]


def test_empty_table(spark):
    assert judged(spark, []) == {}
