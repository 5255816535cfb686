import random
import re

from accessflow.llm import url_filter as uf

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def slow_fit(pattern, host, path):
    """Whether a block pattern fits, by a regular expression of its own for host and path."""
    any_host, any_all = "[^/]", "(?s:.)"
    want_host, slash, want_path = pattern.partition("/")
    tail = ""
    if not slash and want_host.endswith("*"):
        want_host, tail = want_host[:-1], any_all + "*"
    parts = [
        "".join({"*": one + "*", "?": one}.get(c, re.escape(c)) for c in text)
        for one, text in ((any_host, want_host), (any_all, want_path))
    ]
    return re.fullmatch(parts[0] + slash + parts[1] + tail, f".{host}{path}") is not None


def slow_judge(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [
        rule
        for rule in RULES
        for want_host, _, want_path in [rule.partition("/")]
        if ("." + host).endswith("." + want_host) and path.startswith("/" + want_path)
    ]
    rule = max(fits, key=len, default=None)
    patterns = [] if rule else [p for p in uf.BLOCK_PATTERNS if slow_fit(p, host, path)]
    verdict = RULES[rule] if rule else "block" if patterns else "allow"
    return host, path, rule, patterns[-1] if patterns else None, verdict


def test_verdicts_match_rules_tried_one_by_one(spark):
    rng = random.Random(3)
    hosts = ["example", "www", "com", "net", "org", "COM", "ads", "ads-1", "my-casino", "xxx", "notexample", "é", ""]
    paths = ["/en/", "/es/", "/fr", "/", "/login", "/x.exe", "?q=/en/", "#a", "com/", "/en/com/es/", "\n", "://"]
    urls = [None, "", "example.com/en/1", "http://", "HTTP://COM", "http://com/", "http://a.net/" + "es/" * 50_000]
    for _ in range(3_000):
        host = ".".join(rng.choices(hosts, k=rng.randint(0, 4)))
        urls.append("https://" + host + "".join(rng.choices(paths, k=rng.randint(0, 3))))
    # The clashing columns must not reach the result.
    pages = spark.createDataFrame(
        [(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, host string, rule string"
    )
    rows = {r.page_id: tuple(r)[1:] for r in uf.judge_urls(pages).collect()}
    assert rows == {i: slow_judge(url) for i, url in enumerate(urls)}
    assert {"allow", "block"} == {r[-1] for r in rows.values() if r[2]} == {r[-1] for r in rows.values() if not r[2]}


def test_patterns_match_regular_expressions():
    rng = random.Random(5)
    for _ in range(300):
        patterns = ["".join(rng.choices("ab/*?.", k=rng.randint(0, 7))) for _ in range(20)]
        automaton = uf.UrlAutomaton([uf._tokens(p) for p in patterns])
        for _ in range(20):
            host = "".join(rng.choices("ab.", k=rng.randint(0, 5)))
            path = "".join(rng.choices(["", "/a", "/", "b", "/.b"], k=3))
            path = path if path.startswith("/") else ""
            fits = [i for i, p in enumerate(patterns) if slow_fit(p, host, path)]
            assert automaton.last_match(f".{host}{path}") == max(fits, default=None), (patterns, host, path)


def test_empty_table_repeated_rows_and_equal_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (1, "http://a.b/c"), (None, None)], "page_id long, url string")
    rules = [uf.SiteRule("block", "b", "/c"), uf.SiteRule("allow", "b", "/c"), uf.SiteRule("allow", "a.b", "/")]
    found = sorted((r.page_id or 0, r.rule, r.verdict) for r in uf.judge_urls(pages, rules, []).collect())
    assert found == [(0, None, "allow"), (1, "a.b/", "allow"), (1, "a.b/", "allow")]
    assert uf.judge_urls(pages.limit(0)).count() == 0
    assert uf.judge_urls(pages, [], []).where("verdict = 'allow'").count() == 3
