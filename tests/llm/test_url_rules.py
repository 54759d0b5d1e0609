"""URL verdicts against a plain loop over all rules."""

from __future__ import annotations

import itertools
import re

from lakeworks.llm import url_rules

WORDS = ["spam", "pills"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in url_rules.SITE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    return host, path, None, "block" if set(re.split(r"[.-]", host)) & set(WORDS) else "allow"


def test_verdicts_match_plain_loop(spark):
    hosts = ["example.org", "a.EXAMPLE.org", "notexample.org", "org", "x.com", "comx", "cheap-pills.net", "myspam.net",
             "spam.farm.fr", "ex.org:80", "üä.com", "", "a.example.org\n", "spam.com"]
    paths = ["", "/", "/es/", "/es", "/en/125?q=/es/", "/en/2#x", "/fr/1", "/de/a/b", "/DE/", "?a=/de/", "/fr/\n/x", "/fr//://a"]
    urls = [f"{s}{h}{p}" for s, h, p in itertools.product(["http://", "://"], hosts, paths)]
    urls += [None, "", "no scheme/es/", "mailto:a@example.org", urls[0], "https://x.com/fr/" + "a/" * 20_000]
    pages = spark.createDataFrame([(k, u, "taken") for k, u in enumerate(urls)] + [(None, urls[3], "")],
                                  "page_id long, url string, host string")
    rules = url_rules.rule_table(spark, url_rules.SITE_RULES, WORDS)
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls) + 1
    for k, u in enumerate(urls):
        assert got[k] == plain(u), u
    assert url_rules.judge_urls(pages.filter("page_id = -1"), rules).collect() == []


def test_main_path_runs_in_the_engine(spark, small_dir):
    plan = url_rules.page_verdicts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_rules_are_filed_under_their_rarest_token(spark):
    rules = url_rules.rule_table(spark, url_rules.SITE_RULES, ["farm-links"])
    spread = spark.createDataFrame([(t,) for t in ["com"] * 9 + ["/de"] * 3 + ["org"] * 4 + ["/en"] * 2 + ["/fr"] * 20 + ["example"] * 5 + ["farm"]], "token string")
    filed = {r.rule: r.token for r in url_rules.rule_index(spread, rules).collect()}
    assert filed == {"org/": "org", "example.org/es/": "/es", "example.org/en/1": "/en", "com/fr/": "com", "com/de/": "/de", None: "links"}
