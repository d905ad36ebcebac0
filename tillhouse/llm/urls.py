"""Allowlist and blocklist filtering of web pages and their URL aliases, using only built-in Spark functions.

URLs linked by redirects or canonical links serve the same content, so they are grouped into connected components.
A block on one URL propagates to the aliases that match no rule, unless a URL in the component is explicitly allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
_HTML_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?([^\s"'<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[\s;]url\s*=\s*["']?([^\s"'<>]+)"""


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """Parse ``host/path`` rule strings into a (host, path, verdict) DataFrame."""
    rule_dfs = [
        spark.range(1).select(
            explode(lit(list(rules)).cast("array<string>")).alias("rule"), lit(verdict)
        )
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
    ]
    host, path = (regexp_extract("rule", r"(?s)([^/]*)(.*)", group) for group in (1, 2))
    return (
        rule_dfs[0]
        .union(rule_dfs[1])
        .toDF("rule", "verdict")
        .select(host.alias("host"), path.alias("path"), "verdict")
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url, html) against any number of ``rules`` (host, path, verdict).

    A rule matches its host and all subdomains when its path is a prefix of the page's path. The longest rule wins, and
    ``allow`` wins ties. A page with no matching rule is blocked if one of its aliases is blocked and none is explicitly
    allowed. Aliases come from canonical links and meta refresh tags in the HTML and from ``redirects`` (url, target).
    They are undirected and transitive, including through URLs that are not in ``pages``. The scheme, fragment and
    tracking parameters are ignored.

    The output columns are ``page_id``, ``url``, ``host``, ``path``, the directly matched ``rule``, ``verdict``, and
    ``alias_rule``, the rule inherited when there is no direct match. A URL that is null or has no ``://`` gets an empty
    host and path and is allowed. Null HTML has no links, and a null rule path is treated as empty. Other rules and
    redirects with nulls are ignored, as are unknown verdicts. Duplicate pages are preserved, and empty input gives an
    empty result.
    """
    url = col("url").cast("string")
    html = regexp_replace(col("html").cast("string"), _HTML_COMMENT_PATTERN, "")
    links = array(
        *(
            regexp_extract(html, pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    pages = materialize(
        pages.select(
            "page_id", url.alias("url"), array_remove(links, "").alias("links")
        )
    )
    edges = pages.select("url", explode("links").alias("target"))
    edges = edges.withColumn("target", replace("target", lit("&amp;"), lit("&")))
    if redirects is not None:
        edges = edges.union(redirects.select(url, col("target").cast("string")))
    edges = edges.withColumn("target", _resolve_link(col("target"), url))
    edges = materialize(
        edges.select(
            normalize_url(url).alias("url"),
            normalize_url(col("target")).alias("target"),
        ).dropna()
    )

    rules = materialize(_deduplicate_rules(rules))
    aliases = materialize(connected_components(edges))
    matched_aliases = _with_matching_rule(
        aliases.select("component", col("node").alias("url")), rules
    ).dropna(subset="rule")
    component_verdicts = matched_aliases.groupBy("component").agg(
        F.min(struct("verdict", "rule")).alias("shared")
    )
    inherited = skew_aware_join(aliases, component_verdicts, "component").select(
        "node", "shared"
    )

    classified = _with_matching_rule(pages.select("page_id", "url"), rules).join(
        inherited, normalize_url(url) == col("node"), "left"
    )
    verdict = coalesce("verdict", "shared.verdict", lit(ALLOW)).alias("verdict")
    alias_rule = when(col("rule").isNull(), col("shared.rule")).alias("alias_rule")
    return classified.select(
        "page_id", "url", "host", "path", "rule", verdict, alias_rule
    )


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return _lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme name, fragment and tracking parameters from a URL. Return null if it has no host."""
    query = rtrim(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        lit("?&"),
    )
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(lit("://"), nullif(extract_host(url), lit("")), path, query)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one verdict per host and path. ``allow`` sorts before ``block``, so taking the minimum gives it precedence."""
    host = _lower_ascii(col("host").cast("string"))
    path = coalesce(col("path").cast("string"), lit(""))
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (host != ""))
    return rules.groupBy(host.alias("domain"), path.alias("prefix")).agg(
        F.min("verdict").alias("verdict")
    )


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the best matching ``rule`` with its ``verdict``.

    Each distinct (host, path) is expanded to its domain suffixes, then to its path prefixes at the lengths used by each
    domain's rules. This avoids comparing a URL with every rule for its host and keeps both joins equi-joins.
    """
    df = df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    max_dots = rules.agg(F.max(regexp_count("domain", lit(r"\.")))).first()[0] or 0
    depths = sequence(
        lit(1), least(regexp_count("host", lit(r"\.")), lit(max_dots)) + 1
    )
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    candidates = (
        df.select("host", "path").distinct().withColumn("domain", explode(domains))
    )

    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    candidates = candidates.join(prefix_lengths, "domain").filter(
        col("length") <= length("path")
    )
    matches = candidates.withColumn("prefix", left("path", "length")).join(
        rules, ["domain", "prefix"]
    )
    rule = concat("domain", "prefix")
    best_rule = F.min(
        struct((-length(rule)).alias("rank"), "verdict", rule.alias("rule"))
    ).alias("best")
    best_matches = (
        matches.groupBy("host", "path")
        .agg(best_rule)
        .select("host", "path", "best.rule", "best.verdict")
    )
    return skew_aware_join(df, best_matches, ["host", "path"], "left")


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link against its page's URL, handling leading ``./`` and ``../`` segments."""
    root = concat(lit("://"), extract_host(base_url))
    dot_segments = regexp_extract(link, r"^(?:\.\.?/)*+", 0)
    base_segments = split(extract_path(base_url), "/")
    dir_segments = F.slice(
        base_segments,
        1,
        greatest(
            size(base_segments) - 1 - regexp_count(dot_segments, lit(r"\.\./")), lit(1)
        ),
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(root, link))
        .when(link.startswith("?"), concat(root, extract_path(base_url), link))
        .when(link.startswith("#") | (link == ""), base_url)
        .otherwise(
            concat(
                root,
                array_join(dir_segments, "/"),
                lit("/"),
                substr(link, length(dot_segments) + 1),
            )
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
