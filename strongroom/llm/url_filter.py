"""Filter URLs with allow and block rules that also propagate to a URL's aliases.

Everything here runs in the JVM as DataFrame operations.
"""

import json
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    explode,
    flatten,
    from_json,
    lit,
    struct,
    substring_index,
    try_element_at,
    when,
)

from strongroom.llm import urls
from strongroom.llm.stars import find_component_roots
from strongroom.operators.skew import salted_join
from strongroom.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = "struct<length: int, allows: boolean, name: string, path: string>"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    redirects: DataFrame | None = None,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return an allow or block verdict for each page.

    The output columns are ``key``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and
    ``decided_by``, which is ``rule``, ``alias`` or ``default``.

    The longest matching rule takes precedence, and allow wins ties. A URL with no matching rule
    inherits from its aliases: the addresses transitively connected to it by canonical links,
    refresh redirects, the same ``urls.canonicalize_url`` result or the crawler's ``redirects``
    (columns ``source`` and ``target``). It is allowed if a rule allows any alias, otherwise
    blocked if a rule blocks one, and otherwise allowed.

    A null URL or one without ``://`` has an empty host and path and no aliases, and is allowed.
    Null or empty HTML declares no aliases, and HTML is never truncated. Rows with a null or
    duplicate key get their own result, other columns are ignored, and empty input produces an
    empty result.
    """
    alias_targets = urls.extract_alias_targets(col(url), col(html))
    links = materialize(
        pages.select(key, url, alias_targets).toDF("key", "url", "targets")
    )
    roots = find_component_roots(
        _build_alias_edges(links, redirects), "source", "target"
    )
    aliases = roots.where("node.is_address").select("node.name", "root.name")
    aliases = aliases.toDF("address", "alias_group")

    address_allows = _match_longest_rule(col("address"), rules)["allows"]
    group_verdicts = aliases.groupBy("alias_group").agg(
        F.max(address_allows).alias("alias_allows")
    )
    alias_verdicts = salted_join(aliases, group_verdicts, ["alias_group"])
    page_addresses = links.select(
        "key", "url", urls.strip_fragment(col("url")).alias("address")
    )
    joined = salted_join(page_addresses, alias_verdicts, ["address"], "left")

    rule_allows = col("best.allows")
    alias_allows = col("alias_allows")
    decided_by = when(rule_allows.isNotNull(), "rule").when(
        alias_allows.isNotNull(), "alias"
    )
    return joined.withColumn("best", _match_longest_rule(col("url"), rules)).select(
        col("key").alias(key),
        urls.host(col("url")).alias("host"),
        urls.path(col("url")).alias("path"),
        col("best.name").alias("rule"),
        when(coalesce(rule_allows, alias_allows, lit(True)), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        "alias_group",
        decided_by.otherwise("default").alias("decided_by"),
    )


def _build_alias_edges(links: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Build edges from each address to its canonical URL, and between aliased canonical URLs.

    Canonical URLs sort before addresses, so every address ends up with a canonical URL as its root.
    """

    def build_canonical_node(url_col: str) -> Column:
        return _build_node(urls.canonicalize_url(col(url_col)), is_address=False)

    alias_pairs = links.select(
        col("url").alias("source"), explode("targets").alias("target")
    )
    if redirects is not None:
        alias_pairs = alias_pairs.union(redirects.select("source", "target"))
    alias_pairs = alias_pairs.dropna()
    all_urls = links.select("url").union(
        alias_pairs.select(explode(array("source", "target")))
    )
    address_node = _build_node(urls.strip_fragment(col("url")), is_address=True)
    edges = all_urls.select(address_node, build_canonical_node("url")).union(
        alias_pairs.select(
            build_canonical_node("source"), build_canonical_node("target")
        )
    )
    return edges.toDF("source", "target")


def _build_node(name: Column, *, is_address: bool) -> Column:
    node = struct(lit(is_address).alias("is_address"), name.alias("name"))
    return when(name.isNotNull(), node)


def _match_longest_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule, or null if none, by looking up each suffix of the host."""
    rules_by_host: dict[str, list[dict]] = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"a rule needs a host and a verdict of allow or block: {host + path}"
            )
        name = host.lower() + path
        entry = {
            "length": len(name),
            "allows": verdict == ALLOW,
            "name": name,
            "path": path,
        }
        rules_by_host.setdefault(host.lower(), []).append(entry)
    rule_map = from_json(
        lit(json.dumps(rules_by_host)), f"map<string, array<{_RULE_SCHEMA}>>"
    )
    max_depth = max((host.count(".") + 1 for host in rules_by_host), default=1)
    suffixes = [
        substring_index(urls.host(url), ".", -depth)
        for depth in range(1, max_depth + 1)
    ]
    candidates = flatten(
        array_compact(array(*(try_element_at(rule_map, s) for s in suffixes)))
    )
    return array_max(
        F.filter(candidates, lambda rule: urls.path(url).startswith(rule["path"]))
    )
