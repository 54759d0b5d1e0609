"""URL verdicts from site rules and pattern rules, found through an index of rare tokens.

Running every pattern on every URL costs rules times URLs. Instead, each rule is
filed under the one of its literal tokens that is rarest among the URLs. A URL's
own tokens fetch the few rules that can match it, and only those are tried as
regular expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.tables import load

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Separates the host from the path in what the patterns are tried on; neither part holds a line break there.
GAP = "\n"

#: Site rules: verdict, host (with all its subdomains) and the beginning of the path. The longest that fits decides.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Words that mark junk sites in host names, standing alone between dots and hyphens. They decide where no site rule fits.
JUNK_WORDS = ["adult", "bet", "casino", "cheap", "escort", "farm-links", "loans", "pills", "porn", "replica", "spam",
              "torrent", "viagra", "xxx"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty if the URL is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def tokens(host: Column, path: Column) -> Column:
    """Distinct runs of letters and digits of a URL; those of the path begin with a slash."""
    words = (F.filter(F.split(text, r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"), lambda t: t != "") for text in (host, path))
    return F.array_distinct(F.concat(next(words), F.transform(next(words), lambda t: F.concat(F.lit("/"), t))))


def rule_table(spark: SparkSession, site_rules: list[tuple[str, str, str]], junk_words: list[str]) -> DataFrame:
    """Rules as rows: ``rule``, ``verdict``, ``weight`` (the largest decides), ``pattern`` and literal ``words``.

    ``words`` are tokens that every URL matched by the pattern holds. The last
    word of a path may go on in the URL, unless something stands after it.
    """
    def quoted(text: str) -> str:
        return r"\Q" + text + r"\E"

    rows = [(host + path, verdict, len(host + path), rf"^(?:[^{GAP}]*\.)?{quoted(host)}{GAP}{quoted(path)}",
             [w for w in host.replace("-", ".").split(".") if w]
             + ["/" + w for w in re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+(?=[^0-9A-Za-z\x80-\U0010FFFF])", path)])
            for verdict, host, path in site_rules]
    rows += [(None, "block", 0, rf"^(?:[^{GAP}]*[.-])?{quoted(word)}[.{GAP}-]", word.split("-")) for word in junk_words]
    return spark.range(1).select(F.inline(F.array(*(F.struct(
        F.lit(rule).cast("string").alias("rule"), F.lit(verdict).alias("verdict"), F.lit(weight).alias("weight"),
        F.lit(pattern).alias("pattern"), F.array(*map(F.lit, words)).alias("words"))
        for rule, verdict, weight, pattern, words in rows))))


def rule_index(spread: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules with the ``token`` they are filed under: of their words the one that the fewest URLs hold."""
    named = rules.select("pattern", F.explode("words").alias("token"))
    counts = (spread.join(F.broadcast(named.select("token").distinct()), "token").groupBy("token")
              .agg(F.count(F.lit(1)).alias("urls")))
    return (named.join(counts, "token", "left")
            .groupBy("pattern").agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
            .join(rules.drop("words"), "pattern"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (page_id, url).

    The matching rule with the largest weight decides; among equals a block goes
    before an allow, then the first rule by name. URLs that no rule matches are
    allowed, also null and malformed ones, whose host and path are empty.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url").withColumn("host", host).withColumn("path", path)
    # Rules depend on the URL alone, so repeated URLs are judged once.
    urls = parts.filter("host <> ''").select("host", "path").distinct()
    spread = urls.select("host", "path", F.explode(tokens(F.col("host"), F.col("path"))).alias("token"))
    index = rule_index(spread, rules)
    subject = F.concat(F.translate("host", GAP, " "), F.lit(GAP), F.translate("path", GAP, " "))
    best = F.max_by(F.struct("rule", "verdict"), F.struct("weight", F.col("verdict") == "block", "rule"))
    matched = (spread.join(index, "token").filter(F.regexp(subject, F.col("pattern")))
               .groupBy("host", "path").agg(best.alias("found")))
    return parts.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(load(spark, tables_dir, "pages"), rule_table(spark, SITE_RULES, JUNK_WORDS))
