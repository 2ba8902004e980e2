"""Allow and block decisions for web pages, shared along redirects and canonical links."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigencia.operators.components import connected_components

_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_TARGET = r"""(?is)\b(?:href\s*=\s*["']?|url\s*=\s*["']?)\s*([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.net/en/``, that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    Of equally long rules that fit, the first by alphabet counts. Each rule is one
    test for each URL, so this is for lists that a person keeps.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), [-ord(c) for c in r])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _decision(rule: Column, rules: dict[str, str]) -> Column:
    return F.when(rule.isin([r for r, v in rules.items() if v == "allow"] or [""]), "allow").when(rule.isNotNull(), "block")


def _address(url: Column) -> Column:
    """A URL without its scheme and fragment: one node of the graph of aliases. A site's root is ``/``, written or not."""
    return F.concat(url_host(url), F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/")), F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^?#]*(\?[^#]*)", 1))


def alias_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(a, b): full URLs that a page's refresh redirect or canonical link makes aliases.

    Links relative to the site or to the page's folder are completed.
    """
    html, url = F.col(html_col), F.col(url_col)
    tags = F.concat(F.regexp_extract_all(html, F.lit(_REFRESH), F.lit(0)), F.regexp_extract_all(html, F.lit(_CANONICAL), F.lit(0)))
    found = (
        pages.where(F.contains(url, F.lit("://")) & html.rlike(r"(?i)\b(canonical|refresh)\b"))
        .select(url.alias("a"), F.explode(tags).alias("tag"))
        .select("a", F.replace(F.regexp_extract("tag", _TARGET, 1), F.lit("&amp;"), F.lit("&")).alias("to"))
        .where("to <> ''")
    )
    a, to = F.col("a"), F.col("to")
    site = F.concat(F.lit("http://"), url_host(a))
    folder = F.regexp_extract(url_path(a), "^(.*/)", 1)
    full = (
        F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to)
        .when(to.startswith("//"), F.concat(F.lit("http:"), to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.startswith("?") | to.startswith("#"), F.concat(site, url_path(a), to))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), to))
    )
    return found.select("a", full.alias("b")).where(F.contains("b", F.lit("://")))


def judge_pages(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A page that a rule fits
    gets that rule's verdict. Any other page takes the decision of its aliases, the
    URLs that redirects and canonical links reach from it in either direction: allow
    if one of them is allowed by a rule, else block if one is blocked. Without such
    an alias it is allowed, as are null URLs. Repeated rows are judged alike.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(
        F.col(id_col), host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("rule"),
        _address(F.col(url_col)).alias("_at"),
    )
    links = alias_edges(pages, url_col, html_col)
    ends = links.select(F.explode(F.array("a", "b")).alias("u"))
    ruled = ends.select(_address(F.col("u")).alias("node"), _decision(matching_rule(url_host(F.col("u")), url_path(F.col("u")), rules), rules).alias("says"))
    reached = connected_components(links.select(_address(F.col("a")).alias("a"), _address(F.col("b")).alias("b")))
    # "allow" sorts before "block", so the smallest decision is the one that wins.
    passed = ruled.distinct().join(reached, "node").groupBy("component").agg(F.min("says").alias("passed")).where("passed is not null")
    inherited = reached.join(passed, "component").select(F.col("node").alias("_at"), "passed")
    return judged.join(inherited, "_at", "left").select(
        id_col, "host", "path", "rule",
        F.coalesce(_decision(F.col("rule"), rules), F.col("passed"), F.lit("allow")).alias("verdict"),
    )
