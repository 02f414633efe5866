from shelfscope.llm.link_trust import Rule, host_links, host_scores, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/")]


def test_longest_rule_decides(spark):
    urls = ["https://A.Example.ORG/es/5?x=/en/", "http://example.org/en/12#t", "http://example.org/en/2", "http://notexample.org/es/1",
            "ftp://org", "x.com/fr/", None, "http://shop.com/fr/1", "http://shop.com?u=http://org/", "http://cheap-pills.net/a"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id bigint, url string, html string, rule string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, ["pills"]).orderBy("page_id").collect()]
    assert found == [
        ("a.example.org", "/es/5", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("notexample.org", "/es/1", "org/", "allow"), ("org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("shop.com", "/fr/1", "com/fr/", "allow"), ("shop.com", "", None, "allow"),
        ("cheap-pills.net", "/a", None, "block"),
    ]
    assert judge_urls(pages.limit(0), RULES, ["pills"]).count() == 0


def plain_pagerank(edges, seeds, damping=0.85):
    out = {}
    for s, d, n in edges:
        out.setdefault(s, []).append((d, n))
    score = {}
    for _ in range(200):
        fresh = {s: (1 - damping) / len(seeds) for s in seeds}
        for s, targets in out.items():
            for d, n in targets:
                fresh[d] = fresh.get(d, 0) + damping * score.get(s, 0) * n / sum(m for _, m in targets)
        score = fresh
    return score


def test_scores_equal_a_plain_iteration(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("d", "spam", 1), ("c", "d", 1)]
    links = spark.createDataFrame(edges, "src string, dst string, n long")
    found = {r.host: r for r in host_scores(links, spark.createDataFrame([("a",)], "host string"), spark.createDataFrame([("spam",), ("spam",)], "host string")).collect()}
    trust, distrust = plain_pagerank(edges, ["a"]), plain_pagerank([(d, s, n) for s, d, n in edges], ["spam"])
    for host in "abcd":
        assert abs(found[host].trust - trust.get(host, 0)) < 1e-4 and abs(found[host].distrust - distrust.get(host, 0)) < 1e-4


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    pages = spark.createDataFrame([
        (1, "http://farm.net/1", '<a class="x" href="https://casino.net/win">w</a> <a href=/own>o</a>'), (2, "http://good.org/", "<A HREF='//nice.net/'>n</A>"),
        (3, "http://nice.net/", ""), (4, "http://casino.net/", None)], "page_id bigint, url string, html string")
    assert {(r.src, r.dst, r.n) for r in host_links(pages).collect()} == {("farm.net", "casino.net", 1), ("good.org", "nice.net", 1)}
    found = {r.page_id: r.verdict for r in judge_urls(pages, RULES, ["casino"]).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow", 4: "block"}
