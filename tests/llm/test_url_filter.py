import pytest

from ledgerlens.llm.url_filter import host_scores, judge_urls

RULES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/"), ("block", "net", "/es/")]


def test_rules(spark):
    pages = [(1, "HTTP://WWW.Shop.COM/en/x?q", ("www.shop.com", "/en/x", "www.shop.com/en/", "allow")),
             (2, "http://a.shop.com/en/", ("a.shop.com", "/en/", "shop.com/en/", "block")),
             (3, "http://myshop.com/en/#f", ("myshop.com", "/en/", "com/", "allow")),
             (4, "http://shop.com?x=/en/", ("shop.com", "", None, "allow")),
             (5, None, ("", "", None, "allow")), (6, "no scheme/en/", ("", "", None, "allow")),
             (7, "a\nb://c.net/es/d://e", ("c.net", "/es/d://e", "net/es/", "block")),
             (8, "://", ("", "", None, "allow")), (9, "x://É.org/", ("É.org", "/", None, "allow"))]
    table = spark.createDataFrame([(i, url, None) for i, url, _ in pages] + [(None, "x://a.com/", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, RULES).collect()}
    assert found == {i: row for i, _, row in pages}


def test_hosts_answer_for_what_they_link_to(spark):
    link = '<a href="http://bad.net/es/1">x</a>'
    pages = [(1, "http://bad.net/es/1", ""), (2, "http://bad.net/es/2", ""), (3, "http://farm.org/", link), (4, "http://good.org/", ""),
             (5, "http://bad.net/en/", ""), (6, "http://c.com/", '<a href="//good.org/">' + link)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES)
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "block", 6: "allow"}
    assert judge_urls(found.limit(0).selectExpr("page_id", "host url", "path html"), RULES).count() == 0


def test_links_to_a_well_known_blocked_host_count_in_full(spark):
    bad, good = '<a href="http://www.bad.net/es/">x</a>', '<a href="http://good.org/">x</a><a href="http://fine.org/">x</a>'
    pages = [(0, "http://www.bad.net/es/1", ""), (1, "http://good.org/", ""), (2, "http://fine.org/", good), (3, "http://news.org/", good + bad),
             (4, "http://www.farm.org/", bad), *((i, f"http://farm{i}.org/", bad) for i in range(5, 40))]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES)
    assert {r.page_id for r in found.collect() if r.verdict == "allow"} == {1, 2, 3}


def test_scores_match_a_dense_iteration(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    hosts = {"a": (1.0, 0.0), "c": (0.0, 0.5), "d": (0.0, 0.0)}
    found = host_scores(spark.createDataFrame([(h, *s) for h, s in hosts.items()], "host string, trust double, distrust double"),
                        spark.createDataFrame(links, "source string, target string")).collect()
    for kind, edges in ((0, links), (1, [(b, a) for a, b in links])):
        score = {}
        for _ in range(60):
            score = {h: 0.5 * hosts.get(h, (0, 0))[kind] + sum(0.5 * score.get(a, 0) / sum(x == a for x, _ in edges) for a, b in edges if b == h) for h in "abcd"}
        assert {r.host: r[1 + kind] for r in found} == pytest.approx({h: score[h] for h in (r.host for r in found)}, abs=2e-3)
