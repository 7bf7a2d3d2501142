"""Rule-based URL filtering that propagates verdicts across redirects and canonical links.

A blocklist names one URL for a page, but crawlers reach the same page through many. URLs that redirect to each
other or share a canonical URL form a connected component, and a verdict for one of them applies to those that
match no rule. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import bind, null_if_empty
from wakeline.operators.graphs import find_component_roots
from wakeline.operators.lookup import LookupTable
from wakeline.sources.scratch import ScratchSpace

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters used only to track the traffic source.
_TRACKING_PARAMS_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
# Match comments and scripts whole, without capturing them, so that any tags inside are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment. Return null if the URL has no host."""
    host = null_if_empty(F.regexp_replace(extract_host(url), r":(80|443)\z", ""))
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMS_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return F.concat(
        host, F.coalesce(null_if_empty(extract_path(url)), F.lit("/")), query
    )


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame from a short list of (verdict, rule) pairs, such as ``("block", "example.org/ads/")``."""
    rows = [F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules]
    return spark.range(1).select(
        F.inline(F.array(*rows).cast("array<struct<verdict: string, rule: string>>"))
    )


class UrlRules:
    """Matches URLs against a table of (verdict, rule), where a rule is a host followed by a path prefix.

    A rule matches URLs on its host or any subdomain whose path starts with its prefix. The longest rule wins; ties
    go to allow, then to the lexicographically greatest rule. Rows with no host or an unknown verdict are ignored.

    For hosts with up to ``listed_per_host`` rules, every rule is checked against each URL. Hosts with more rules
    use a join on path prefixes instead. The threshold affects only the execution strategy, not the result.
    """

    def __init__(self, rules: DataFrame, listed_per_host: int = 256) -> None:
        rule_url = F.concat(F.lit("://"), "rule")
        entry = F.struct(
            F.length("rule").alias("length"),
            (F.col("verdict") == ALLOW).alias("allows"),
            "rule",
            extract_path(rule_url).alias("path"),
        )
        valid_rules = rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (extract_host(rule_url) != "")
        )
        self._entries = entries = valid_rules.select(
            extract_host(rule_url).alias("domain"), entry.alias("entry")
        )
        host_stats = entries.groupBy("domain").agg(
            (F.count("*") > listed_per_host).alias("crowded"),
            F.collect_set(F.length("entry.path")).alias("lengths"),
        )
        depth_flags = (
            host_stats.select(F.size(F.split("domain", r"\.")), "crowded")
            .distinct()
            .collect()
        )
        self._depths = sorted({depth for depth, _ in depth_flags})
        self._crowded = None
        if any(exceeds_limit for _, exceeds_limit in depth_flags):
            self._crowded = LookupTable(
                host_stats.filter("crowded").drop("crowded"), ["domain"]
            )
            entries = self._crowded.join(entries, "anti")
        self._by_host = LookupTable(
            entries.groupBy("domain").agg(F.collect_set("entry").alias("entries")),
            ["domain"],
        )

    def apply(self, urls: DataFrame) -> DataFrame:
        """Add host, path, rule and allows to rows with a ``url``. The last two are null if no rule matches.

        Runs one lookup per distinct domain depth (label count) in the rules, so the joins never duplicate rows.
        """
        initial_match = F.lit(None).cast(
            self._by_host.table.schema["entries"].dataType.elementType
        )
        df = urls.withColumns(
            {
                "host": extract_host(F.col("url")),
                "path": extract_path(F.col("url")),
                "best": initial_match,
            }
        )
        if self._crowded:
            df = self._best_on_crowded_hosts(df.select("host", "path")).join(
                df.drop("best")
            )
        for depth in self._depths:
            df = self._by_host.join(
                df.withColumn("domain", F.substring_index("host", ".", -depth))
            )
            matches = F.filter(
                "entries", lambda entry: F.col("path").startswith(entry["path"])
            )
            df = df.withColumn("best", F.greatest("best", F.array_max(matches))).drop(
                "domain", "entries"
            )
        return df.withColumns(
            {"rule": F.col("best.rule"), "allows": F.col("best.allows")}
        ).drop("best")

    def _best_on_crowded_hosts(self, host_paths: DataFrame) -> LookupTable:
        """Return the best rule per (host, path) for hosts over the rule limit, by joining on each prefix length."""
        domains = F.array_distinct(
            F.array(*(F.substring_index("host", ".", -depth) for depth in self._depths))
        )
        candidates = self._crowded.join(
            host_paths.withColumn("domain", F.explode(domains)), "inner"
        )
        prefixes = F.transform(
            F.filter("lengths", lambda n: n <= F.length("path")),
            lambda n: F.left("path", n),
        )
        best_by_prefix = self._entries.groupBy(
            "domain", F.col("entry.path").alias("start")
        ).agg(F.max("entry").alias("best"))
        rules = LookupTable(
            self._crowded.join(best_by_prefix, "semi"), ["domain", "start"]
        )
        matches = rules.join(
            candidates.select(
                "host", "path", "domain", F.explode(prefixes).alias("start")
            ),
            "inner",
        )
        return LookupTable(
            matches.groupBy("host", "path").agg(F.max("best").alias("best")),
            ["host", "path"],
        )


def extract_redirect_targets(url: Column, html: Column) -> Column:
    """Return the absolute URLs of a page's canonical links and meta refresh targets."""

    def extract_target(tag: Column) -> Column:
        raw_link = F.coalesce(
            *(
                null_if_empty(F.regexp_extract(tag, pattern, 1))
                for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
            )
        )
        return bind(
            F.replace(raw_link, F.lit("&amp;"), F.lit("&")),
            lambda link: _resolve_link(url, link),
        )

    return F.array_distinct(
        F.array_compact(
            F.transform(
                F.regexp_extract_all(html, F.lit(_HTML_TAG_PATTERN), 1), extract_target
            )
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str | None = "html",
) -> DataFrame:
    """Return one row per page: id, host, path, rule, verdict, and alias_rule if the verdict came from an alias.

    Aliases are URLs with the same normalized form (:func:`normalize_url`), or connected by any chain of canonical
    links, meta refreshes and ``redirects`` (url, target), in either direction. They need not have been crawled.

    A rule matching the page's own URL takes precedence. Otherwise the page is allowed if a rule allows any alias,
    else blocked if a rule blocks any, else it gets the ``default``. A null or malformed URL has an empty host and
    path, no aliases and the default verdict. Null HTML has no links; URLs and HTML are never truncated. Duplicate
    rows get the same verdict, empty input returns no rows, and other columns are not read.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be '{ALLOW}' or '{BLOCK}'.")
    matcher = UrlRules(rules)
    url = F.col(url_col)
    scratch = ScratchSpace()
    targets = extract_redirect_targets(url, F.col(html_col) if html_col else F.lit(""))
    crawled = pages.select(
        F.col(id_col).alias("id"), url.alias("url"), targets.alias("targets")
    )
    crawled = scratch.keep(
        matcher.apply(crawled).withColumn("node", normalize_url(F.col("url")))
    )

    links = crawled.select("url", F.explode("targets").alias("target"))
    links = (
        links
        if redirects is None
        else links.unionByName(redirects.select("url", "target"))
    )
    edges = links.select(
        normalize_url(F.col("url")).alias("a"),
        normalize_url(F.col("target")).alias("b"),
    )
    roots = find_component_roots(edges.filter("a != b"), scratch)

    # Aggregate to one row per normalized URL: its rule decision, if any, and whether a page there needs an alias lookup.
    needs_alias_lookup = F.col("rule").isNull() & F.col("node").isNotNull()
    linked_urls = matcher.apply(
        links.select(F.explode(F.array("url", "target")).alias("url"))
    )
    all_urls = crawled.select(
        "node", "allows", "rule", needs_alias_lookup.alias("asks")
    ).union(
        linked_urls.select(normalize_url(F.col("url")), "allows", "rule", F.lit(False))
    )
    decision_aggs = F.max("decision").alias("decision"), F.max("asks").alias("asks")
    url_decisions = all_urls.withColumn(
        "decision", F.when(F.col("rule").isNotNull(), F.struct("allows", "rule"))
    )
    nodes = (
        url_decisions.dropna(subset="node")
        .groupBy("node")
        .agg(*decision_aggs)
        .join(roots.hint("merge"), "node", "left")
    )
    nodes = scratch.keep(nodes.withColumn("root", F.coalesce("root", "node")))

    # Keep decisions only for components containing an unmatched page, and join them only to those pages.
    component_decisions = (
        nodes.groupBy("root")
        .agg(*decision_aggs)
        .filter("asks AND decision IS NOT NULL")
        .drop("asks")
    )
    alias_decisions = LookupTable(component_decisions, ["root"]).join(
        nodes.filter("asks").select("node", "root"), "inner"
    )
    resolved_pages = LookupTable(alias_decisions.drop("root"), ["node"]).join(
        crawled.filter(needs_alias_lookup)
    )
    scratch.clear(but=[crawled])
    is_allowed = F.coalesce("allows", "decision.allows", F.lit(default == ALLOW))
    return resolved_pages.unionByName(
        crawled.filter(~needs_alias_lookup), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.col("decision.rule").alias("alias_rule"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve a link to an absolute URL. Return null for fragment-only links and schemes that have no host."""
    origin = F.concat(F.lit("https://"), null_if_empty(_extract_url_part(base_url, 1)))
    base_segments = F.split(
        F.regexp_replace(extract_path(base_url), r"\A/|[^/]*\z", ""), "/"
    )
    dot_segments = F.regexp_extract(link, r"^(?:\.\.?/)*+", 0)
    parent_segments = F.slice(
        base_segments,
        1,
        F.greatest(
            F.size(base_segments) - 1 - F.regexp_count(dot_segments, F.lit(r"\.\./")),
            F.lit(0),
        ),
    )
    resolved_path = F.array_join(
        F.array_append(parent_segments, F.substr(link, F.length(dot_segments) + 1)), "/"
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .when(link.startswith("//"), F.concat(F.lit("https:"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, extract_path(base_url), link))
        .when(link.isNotNull(), F.concat(origin, F.lit("/"), resolved_path))
    )
