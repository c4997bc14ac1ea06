"""URL rules, found through the rarest literal token of each rule.

A URL runs the regular expressions of only those rules whose rarest token it contains. The
index is a small hash table inside the query plan, so the URLs are judged where they are
read: nothing is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENTRY = "token string, rule string, verdict string, regex string, site boolean, length int"


@dataclass(frozen=True)
class UrlRule:
    """`host/path` for a host, its subdomains and all paths that start so; or a pattern with `*`.

    A pattern is compared with host, path and what follows in lower case, and may begin and
    end anywhere. Sites come before patterns, and the longest rule wins, then the greatest.
    """

    text: str
    verdict: str
    site: bool = True

    def regex(self) -> str:
        if self.site:
            return r"^(?:[^/?#]*\.)?" + java_literal(self.text)
        return ".*".join(java_literal(part) for part in self.text.split("*"))

    def tokens(self) -> list[str]:
        """Words that every URL under the rule has as whole words: those cut off on both sides."""
        parts = [self.text] if self.site else self.text.split("*")
        found = []
        for part in parts:
            padded = ("." if self.site else "") + part.lower()
            found += re.findall(r"(?<=[^0-9a-z])[0-9a-z]+(?=[^0-9a-z])", padded)
        return sorted(set(found))


def java_literal(text: str) -> str:
    return re.sub(r"([^0-9A-Za-z/])", r"\\\1", text)


#: Pages that hold no text of their own.
PATTERNS = tuple(UrlRule(text, "block", site=False) for text in (
    "/login.", "/signin/", "/signup/", "/cart/", "/checkout/", "/wp-admin/", "/tag/*/page/", "/search?", "?replytocom=",
    "&sessionid=", "?sessionid=", "/calendar/*/day/", "/print/", "/feed/"))


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z lowered; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(target: Column) -> Column:
    return F.array_append(F.array_distinct(F.regexp_extract_all(F.lower(target), F.lit("([0-9a-z]+)"), F.lit(1))), "")


def _index(rules: Sequence[UrlRule], tokens: dict[UrlRule, list[str]]) -> tuple[Column, int]:
    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        for token in tokens[rule] or [""]:
            slots[zlib.crc32(token.encode()) % len(slots)].append({
                "token": token, "rule": rule.text, "verdict": rule.verdict, "regex": rule.regex(),
                "site": rule.site, "length": len(rule.text)})
    return F.from_json(F.lit(json.dumps(slots)), f"array<array<struct<{_ENTRY.replace(' ', ':').replace(',:', ',')}>>>"), len(slots)


def _found(index: tuple[Column, int], target: Column) -> Column:
    """Index entries for the tokens of a URL."""
    table, size = index
    return F.flatten(F.transform(_tokens(target), lambda token: F.filter(
        F.element_at(table, (F.crc32(token.cast("binary")) % size).cast("int") + 1), lambda entry: entry["token"] == token)))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow",
               judgement: str = "judgement") -> DataFrame:
    """All rows and columns of `pages`, and a struct `judgement` of `host`, `path`, `rule`, `site`, `verdict`.

    First the tokens that occur in rules are counted over all URLs, which gives the driver one
    count for each. Then each rule is filed under its rarest token; a rule without one is tried
    on every URL. `rule` is null where none fits and the verdict then is `default`; so it is
    for a null URL, whose host and path are empty.
    """
    address = F.col(f"`{url}`")
    target = F.concat(url_host(address), F.coalesce(F.regexp_extract(address, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit("")))
    every = {rule: rule.tokens() for rule in rules}
    seen = pages.select(F.explode(F.array_distinct(_found(_index(rules, every), target)["token"])).alias("token"))
    counts = {row["token"]: row["count"] for row in seen.groupBy("token").count().collect()}
    rarest = {rule: sorted(tokens, key=lambda token: (counts.get(token, 0), token))[:1] for rule, tokens in every.items()}

    compared = F.when(F.lit(True), target)
    hits = F.filter(_found(_index(rules, rarest), target), lambda entry: F.regexp_like(
        F.when(entry["site"], compared).otherwise(F.lower(compared)), entry["regex"]))
    best = F.array_max(F.transform(hits, lambda entry: F.struct(
        entry["site"].alias("site"), entry["length"].alias("length"), entry["rule"].alias("rule"), entry["verdict"].alias("verdict"))))
    return pages.withColumn(judgement, best).withColumn(judgement, F.struct(
        url_host(address).alias("host"), url_path(address).alias("path"), F.col(f"`{judgement}`.rule").alias("rule"),
        F.col(f"`{judgement}`.site").alias("site"), F.coalesce(F.col(f"`{judgement}`.verdict"), F.lit(default)).alias("verdict")))


#: Site rules of the crawl: which language sections to take from which domains.
SITES = (UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"), UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"))


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Each page's host, path, site rule and verdict; `pattern` names the pattern that decided, if one did."""
    judged = judge_urls(pages.select("page_id", "url"), (*SITES, *PATTERNS))
    return judged.select("page_id", "judgement.host", "judgement.path",
                         F.when(F.col("judgement.site"), F.col("judgement.rule")).alias("rule"), "judgement.verdict",
                         F.when(~F.col("judgement.site"), F.col("judgement.rule")).alias("pattern"))
