"""Allow and block rules for pages, spread over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that say where a visitor came from, not what the page is.
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&#]*&?"


def url_host(url: Column) -> Column:
    """Host of a url in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a url; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def page_identity(url: Column) -> Column:
    """One name for the urls that a site serves the same page under.

    Scheme, fragment, tracking parameters, a ``www.`` or ``m.`` host prefix
    and a closing slash make no difference.  Null without ``://``.
    """
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"(\?[^#]*)", 1), _TRACKING, ""), "[?&]$", "")
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    return F.when(url.contains("://"), F.concat(host, F.regexp_replace(url_path(url), "/$", ""), query))


def resolve_link(url: Column, link: Column) -> Column:
    """Address that a link in the page at ``url`` leads to, without its scheme's name where it has none.

    Links may be relative to the page's site, folder or query, and may go up
    (``..``).  An escaped ``&`` counts as one.  Null for links that lead to no
    page, such as ``mailto:``.
    """
    link = F.regexp_replace(link, "&(?:amp|#38|#[xX]26);", "&")
    site = F.concat(F.lit("http://"), url_host(url))
    place = F.regexp_extract(link, "^([^?#]*)", 1)
    folder = F.regexp_replace(F.regexp_replace(url_path(url), "[^/]*$", ""), "^$", "/")

    def enter(steps: Column, step: Column) -> Column:
        up = F.slice(steps, 1, F.greatest(F.size(steps) - 1, F.lit(1)))
        return F.when(step == "..", up).when(step == ".", steps).otherwise(F.concat(steps, F.array(step)))

    def walked(path: Column) -> Column:
        return F.array_join(F.aggregate(F.split(path, "/"), F.expr("CAST(array() AS array<string>)"), enter), "/")

    rest = F.regexp_extract(link, "^[^?#]*(.*)$", 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (link == ""), F.lit(None))
        .when(place == "", F.concat(site, url_path(url), F.when(rest.startswith("?"), rest).otherwise(F.regexp_extract(url, r"(\?[^#]*)", 1))))
        .otherwise(F.concat(site, walked(F.when(place.startswith("/"), place).otherwise(F.concat(folder, place))), rest))
    )


def link_edges(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links in ``pages`` (``url``, ``html``) as identities ``source``, ``target``."""
    canonical = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    target = F.explode(F.array(*(F.regexp_extract("html", p, 1) for p in (canonical, refresh)))).alias("target")
    return (
        pages.where(F.col("url").contains("://"))
        .select("url", target)
        .select(page_identity(F.col("url")).alias("source"), page_identity(resolve_link(F.col("url"), F.col("target"))).alias("target"))
        .where("target is not null")
    )


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (``size``, ``rule``, ``verdict``), else null.

    A rule (verdict, host, path) fits its host and all subdomains, for paths
    that start with its own.
    """
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in rules
    ]
    return F.array_max(F.array(*fits))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], edges: DataFrame | None = None) -> DataFrame:
    """Allow or block every page.

    A page that a rule fits gets the rule's verdict.  Any other page gets
    that of its aliases, the pages it is connected with by redirects and
    canonical links (``edges``: ``source`` and ``target`` identities, by
    default those in the pages' html): allow if a rule allows one of them,
    else block if one is blocked, else allow.  Returns ``page_id``, ``host``,
    ``path``, ``rule`` and ``verdict``.  Null urls and those without ``://``
    have an empty host and path and no aliases.  Repeated rows each get a
    verdict; other columns are ignored.
    """
    links = connected_components(link_edges(pages) if edges is None else edges, "source", "target")
    judged = (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), page_identity(F.col("url")).alias("node"))
        .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
        .join(links, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    # "allow" sorts before "block", so the smallest verdict gives allow precedence.
    shared = judged.where("fit is not null and component is not null").groupBy("component").agg(F.min("fit.verdict").alias("alias_verdict"))
    return judged.join(shared, "component", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.col("alias_verdict"), F.lit("allow")).alias("verdict"),
    )
