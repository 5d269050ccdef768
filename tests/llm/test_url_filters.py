import random
import re

from starhouse.llm import url_filters


def brute_force(url, allow, block):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups() if url and "://" in url else ("", "")
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fitting = []
    for verdict, rules in (("allow", allow), ("block", block)):
        for rule in rules:
            name, slash, rest = rule.partition("/")
            if ("." + host).endswith("." + name) and path.startswith(slash + rest):
                fitting.append((name.count("."), len(rest), verdict == "block", rule, verdict))
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


def test_against_trying_every_rule(spark):
    rng = random.Random(3)
    part = lambda *x: "".join(rng.choice(x) for _ in range(rng.randrange(4)))
    allow = ["com/", "a.com/x", "b.a.com/x/y/", "org", "a.org//", "a.com/x/"]
    block = ["a.com/x/", "net/x/", "com/x/y", "b.org/", "a.com/xx"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{part('a.', 'b.', 'A.')}{rng.choice(['com', 'net', 'org', 'ORG', ''])}"
            f"{rng.choice(['', '/'])}{part('x', 'y', '/', 'x/')}{rng.choice(['', '?q=/x/', '#://com/', ':80/'])}" for _ in range(600)]
    urls += [None, "", "no host", "a.com/x/", "http://xcom/", "x\n://a.com/x/\n"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, Verdict string")
    rows = url_filters.judge_urls(pages, allow, block).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == brute_force(urls[r["page_id"]], allow, block), r["url"]
    assert url_filters.judge_urls(pages.limit(0), allow, block).count() == 0


def test_pages(spark, sf001):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in url_filters.page_verdicts(spark, sf001).collect():
        assert tuple(r)[1:] == brute_force(urls[r["page_id"]], url_filters.ALLOWED, url_filters.BLOCKED)
