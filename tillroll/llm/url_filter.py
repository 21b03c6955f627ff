"""Judge URLs by pattern rules without trying every rule on every URL.

A rule can only match a URL that contains all of the rule's literal tokens. So each rule is indexed
by one of them, the one that the fewest URLs hold; a URL's tokens fetch the rules indexed by them,
and only those rules run their regular expression on it."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import lower_ascii, whole

_NOT_TOKEN = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A rule as text, its verdict (``allow`` or ``block``), the expression that an address (host
    and path) must match, and the whole tokens that any match contains."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    is_site: bool


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with its subdomains and the paths that start as given, such as
    ``example.net/en/``."""
    host, slash, path = site.partition("/")
    whole_path = path.rsplit("/", 1)[0] if "/" in path else ""
    tokens = re.split(_NOT_TOKEN, f"{host} {whole_path}")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    return Rule(site, verdict, pattern, tuple(t for t in tokens if t), True)


def word_rule(verdict: str, *found: str) -> Rule:
    """A rule for addresses that hold the words one after the other, such as ``free bets``."""
    pattern = "(?:^|[^a-z0-9])" + _NOT_TOKEN.join(found) + "(?:[^a-z0-9]|$)"
    return Rule(" ".join(found), verdict, pattern, found, False)


# Site rules of the house list.
SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)
# Words that mark gambling, adult, advertising, pharmacy and spam hosts.
WORD_RULES = tuple(
    word_rule("block", *found.split())
    for found in (
        "adult", "ads", "bets", "casino", "cheap pills", "escort", "free bets", "gambling",
        "payday loans", "poker", "porn", "sex", "slots", "spam", "torrent", "viagra", "xxx",
    )
)


def address(url: str | Column) -> tuple[Column, Column]:
    """Host and path of a URL. The host is what follows the first ``://`` up to ``/``, ``?``, ``#``
    or the end, A-Z in lower case; the path follows it up to ``?``, ``#`` or the end. Both are
    empty for null and for text without ``://``."""
    host = F.regexp_extract(whole(url), r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(whole(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return lower_ascii(host), path


def _rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    rows = [(r.name, r.verdict, r.pattern, list(r.tokens), r.is_site) for r in rules]
    schema = "rule string, verdict string, pattern string, tokens array<string>, is_site boolean"
    return spark.createDataFrame(rows, schema)


def judge_urls(
    pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = SITE_RULES + WORD_RULES
) -> DataFrame:
    """Per row of ``pages``: ``page`` (a struct of all its columns), ``host``, ``path``, ``rule``,
    ``verdict`` and ``matched``.

    Of the matching site rules the longest decides and is named in ``rule``. Without one, ``rule``
    is null and the verdict is ``block`` if a word rule matches and ``allow`` otherwise; ``matched``
    names the rule that decided in either case. Null, empty and malformed URLs have an empty host
    and are allowed. Repeated rows stay. An empty table gives no rows."""
    host, path = address(url)
    judged = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), host.alias("host"), path.alias("path"))
    addresses = judged.select("host", "path").distinct()
    text = F.concat("host", "path")
    tokens = addresses.select(
        "host", "path", F.explode(F.array_distinct(F.split(lower_ascii(text), _NOT_TOKEN))).alias("token")
    )
    table = _rule_table(pages.sparkSession, rules)
    of_rule = table.select("rule", "is_site", F.explode("tokens").alias("token"))
    held = (
        tokens.join(of_rule.select("token").distinct(), "token", "left_semi")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rarest = (
        of_rule.join(held, "token", "left")
        .groupBy("rule", "is_site")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"].alias("token"))
    )
    index = table.drop("tokens").join(rarest, ["rule", "is_site"])
    against = F.when(F.col("is_site"), text).otherwise(lower_ascii(text))
    best = (
        tokens.join(index, "token")
        .where(F.regexp_like(against, F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.max(F.struct("is_site", F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        "page",
        "host",
        "path",
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        F.col("best.rule").alias("matched"),
    )
