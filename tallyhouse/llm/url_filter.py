"""URL filtering with allow and block rules that propagate to a page's aliases.

Redirects and canonical links group URLs into alias classes, computed as connected components.
A URL that matches a rule gets that rule's verdict. An unmatched URL is blocked if a rule blocks one of
its aliases and no rule allows another: an explicit allow always takes precedence over an inherited
block. Implemented entirely in Spark SQL.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

from tallyhouse.llm.tables import written, materialize_with_metrics
from tallyhouse.operators.components import connected_components
from tallyhouse.plans.parallelism import broadcast_if_small

_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(-->|$)|<script\b.*?(</script|$)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?([^"'\s<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(utm_\w+|gclid|fbclid|msclkid)=[^&]*&?"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's `page_id`, `url`, `host`, `path`, `rule`, `verdict`, `alias_class` and `inherited_rule`.

    `rules` has `verdict` (allow or block), `host` and `path` columns. A rule matches URLs on its host
    and all subdomains by path prefix. The longest match becomes the page's `rule`, with ties going
    to allow. `inherited_rule` is the blocking rule inherited from an alias, if any. A page with
    neither is allowed. Aliases come from the canonical link and meta refresh in each page's head,
    and from the `source` and `target` URLs in `redirects`; cycles are safe. URLs that differ only
    in scheme, `www.` or `m.`, a trailing slash, tracking parameters or fragment are also aliases.

    A URL that is null or lacks `://` has an empty host and path and no aliases, and null HTML
    declares no aliases. Duplicate rows are preserved, other columns are ignored, and empty input
    produces no rows. The HTML is read once and never shuffled.
    """
    url = col(url_column)
    parsed_pages_df = written(
        pages.select(
            col(id_column).alias("page_id"),
            url.alias("url"),
            _extract_declared_urls(url, html_column).alias("targets"),
        )
    )
    edges_df = parsed_pages_df.selectExpr("url AS source", "explode(targets) AS target")
    if redirects is not None:
        edges_df = edges_df.union(redirects.select("source", "target"))
    components_df = written(
        connected_components(
            edges_df.select(
                _normalize_url("source").alias("a"), _normalize_url("target").alias("b")
            )
        )
    )

    def add_url_parts(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "host": url_host("url"),
                "path": url_path("url"),
                "node": _normalize_url("url"),
            }
        )

    def add_alias_class(df: DataFrame) -> DataFrame:
        return df.join(components_df, "node", "left").withColumn(
            "alias_class", coalesce("component", "node")
        )

    all_urls_df = parsed_pages_df.select("url").union(
        edges_df.selectExpr("explode(array(source, target))")
    )
    matches_df = written(_match_longest_rule(add_url_parts(all_urls_df), rules))
    blocked_classes_df = written(
        add_alias_class(matches_df)
        .groupBy("alias_class")
        .agg(expr("IF(bool_or(allows), NULL, min(rule)) AS inherited_rule"))
        .filter("inherited_rule IS NOT NULL")
    )
    return (
        add_alias_class(
            add_url_parts(parsed_pages_df).join(
                matches_df, ["host", "path", "node"], "left"
            )
        )
        .join(blocked_classes_df, "alias_class", "left")
        .selectExpr(
            "page_id",
            "url",
            "host",
            "path",
            "rule",
            "IF(coalesce(allows, inherited_rule IS NULL), 'allow', 'block') AS verdict",
            "alias_class",
            "IF(rule IS NULL, inherited_rule, NULL) AS inherited_rule",
        )
    )


def url_host(url: str | Column) -> Column:
    """Extract the host, from after the first `://` up to `/`, `?`, `#` or the end, lowercasing ASCII letters."""
    return _ascii_lower(_extract_or_empty(url, "://([^/?#]*)"))


def url_path(url: str | Column) -> Column:
    """Extract the path, from after the host up to `?`, `#` or the end."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def _extract_or_empty(text: str | Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def _ascii_lower(text: str | Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: str) -> Column:
    """Strip the URL parts that conventionally do not identify the page. Return null if there is no host."""
    host = regexp_replace(url_host(url), r"^(www|m)\.(?=.*\.)|:(80|443)$", "")
    path = regexp_replace(url_path(url), r"/(index\.html?)?$", "")
    query = regexp_replace(
        regexp_replace(
            _extract_or_empty(url, "://[^?#]*([^#]*)"), _TRACKING_PARAM_PATTERN, ""
        ),
        "[?&]$",
        "",
    )
    return when(host != "", concat(host, path, query))


def _extract_declared_urls(url: Column, html_column: str) -> Column:
    """Extract the canonical link and meta refresh target from a page's head as absolute URLs."""
    head = regexp_replace(
        split(html_column, r"(?i)<body\b", 2)[0], _COMMENT_OR_SCRIPT_PATTERN, ""
    )
    links = F.filter(
        array(
            _extract_or_empty(head, _CANONICAL_LINK_PATTERN),
            _extract_or_empty(head, _META_REFRESH_PATTERN),
        ),
        lambda link: link != "",
    )
    return transform(
        links, lambda link: _resolve_link(replace(link, lit("&amp;"), lit("&")), url)
    )


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a possibly relative link against the URL of its page."""
    origin = concat(lit("://"), url_host(base_url))
    segments = split(
        concat(
            _extract_or_empty(url_path(base_url), "(?s)^/(.*/)?"),
            _extract_or_empty(link, "^([^?#]*)"),
        ),
        "/",
    )

    def apply_segment(path: Column, segment: Column) -> Column:
        parent_path = regexp_replace(path, "/[^/]*$", "")
        return (
            when(segment == ".", path)
            .when(segment == "..", parent_path)
            .otherwise(concat(path, lit("/"), segment))
        )

    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, url_path(base_url), link))
        .when(link.startswith("#"), base_url)
        .otherwise(
            concat(
                origin,
                aggregate(segments, lit(""), apply_segment),
                _extract_or_empty(link, "([?#].*)"),
            )
        )
    )


def _match_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matched (host, path, node) with its longest matching `rule` and that rule's `allows` flag."""
    rules, metrics = materialize_with_metrics(
        rules.select(
            _ascii_lower("host").alias("domain"),
            expr("coalesce(path, '') AS prefix"),
            expr(
                "CASE verdict WHEN 'allow' THEN true WHEN 'block' THEN false END AS allows"
            ),
        ),
        rules="count(*)",
        unclear="count_if(allows IS NULL OR coalesce(domain, '') = '')",
        labels=r"coalesce(max(size(split(domain, '\\.'))), 1)",
    )
    if metrics["unclear"]:
        raise ValueError("every rule needs a host, and allow or block as its verdict")
    host_suffixes_expr = f"array_distinct(transform(sequence(1, {metrics['labels']}), labels -> substring_index(host, '.', -labels)))"
    return (
        urls.selectExpr(
            "host", "path", "node", f"explode({host_suffixes_expr}) AS domain"
        )
        .join(broadcast_if_small(rules, metrics["rules"]), "domain")
        .filter("startswith(path, prefix)")
        .groupBy("host", "path", "node")
        .agg(
            expr(
                "max(struct(length(domain || prefix), allows, domain || prefix AS rule)) AS best"
            )
        )
        .select("host", "path", "node", "best.rule", "best.allows")
    )
