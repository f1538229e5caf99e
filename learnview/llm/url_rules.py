"""Allow and block rules for pages, followed through redirects and canonical links.

A page that a rule names is judged by the longest such rule.  Other pages take
over the verdict of their aliases: addresses joined by canonical links or
redirects, directly or through others, are one page under several names.  An
explicit allow among the aliases outweighs any block; without either the page is
allowed.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnview.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """``verdict`` for every page of ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest fitting rule, else null.

    The rules are part of the query plan, so they should number in the
    hundreds at most.  Of equally long rules, which can only differ in where
    the host ends, the one listed first wins.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)``: the canonical link and the redirect that each page's HTML declares.

    A target without a scheme is completed from the page's own address;
    fragments are dropped.
    """
    url, target = F.col("url"), F.col("target")
    declared = F.array(F.regexp_extract("html", _LINK, 1), F.regexp_extract("html", _REFRESH, 1))
    links = pages.where(url.isNotNull()).select("url", F.explode(declared).alias("target")).where("target != ''")
    scheme, site = F.regexp_extract(url, r"^(.*?:)//", 1), F.regexp_extract(url, r"^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    full = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(folder, F.when(folder.endswith("/"), "").otherwise("/"), target))
    )
    return links.select(without_fragment(url).alias("source"), without_fragment(full).alias("target")).distinct()


def without_fragment(url: Column) -> Column:
    return F.substring_index(url, "#", 1)


def alias_verdicts(links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(url, alias_verdict)`` of every linked address whose aliases include one that a rule names."""
    members = connected_components(links, "source", "target")
    judged = matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"]
    # 'allow' sorts before 'block', so the minimum gives it precedence.
    verdicts = members.groupBy("component").agg(F.min(judged).alias("alias_verdict")).where("alias_verdict is not null")
    return members.join(verdicts, "component").select(F.col("node").alias("url"), "alias_verdict")


def judge_pages(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``links`` holds redirect and canonical links as ``(source, target)``
    addresses without fragments; by default they are read from the pages' HTML.
    A null address, or one without ``://``, has an empty host and path.
    """
    links = page_links(pages) if links is None else links
    verdicts = alias_verdicts(links, rules).withColumnRenamed("url", "_alias")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select(
        "page_id", without_fragment(F.col("url")).alias("_url"), host.alias("host"), path.alias("path"),
        matching_rule(host, path, rules).alias("_match"),
    )
    return judged.join(verdicts, F.col("_url") == F.col("_alias"), "left").select(
        "page_id", "host", "path", F.col("_match.rule").alias("rule"),
        F.coalesce("_match.verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"),
    )


def parse_rule(text: str) -> Rule:
    """A rule written as ``<verdict> <host><path>``, the path starting at the first ``/``."""
    m = re.fullmatch(r"(allow|block) ([^/\s]+)(/\S*)?", text)
    if not m:
        raise ValueError(f"not a rule: {text!r}")
    return Rule(m[1], m[2], m[3] or "")
