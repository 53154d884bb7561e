"""Parse, canonicalize and resolve URLs, and extract canonical and redirect targets from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TRACKING_PARAMETER_PATTERN = r"(?i)(?<=[?&])(?:utm_\w+|fbclid|gclid|msclkid)=[^&]*&?"
_CANONICAL_TAG_PATTERN = (
    r"""(?i)<link(?=\s)(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>"""
)
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta(?=\s)(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
)
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.

    Returns an empty string if there is no ``://``.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def strip_fragment(url: Column) -> Column:
    """Remove the fragment, leaving the address that is fetched; null for a URL without a host."""
    return when(
        _extract_url_part(url, 1) != "", regexp_extract(url, "(?s)^.*?://[^#]*", 0)
    )


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL so that variants that servers commonly redirect between compare equal.

    Drops the scheme, default port, a ``www.`` or ``m.`` prefix, an index file or trailing slash,
    tracking parameters and the fragment. Returns null for a URL without a host.
    """
    normalized_host = regexp_replace(
        host(url), r"^(?:www|m)\.(?=.*\.)|:(?:80|443)$", ""
    )
    normalized_path = regexp_replace(path(url), r"/(?:index\.html?)?$", "")
    query = regexp_replace(
        regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), _TRACKING_PARAMETER_PATTERN, ""
    )
    return when(
        normalized_host != "",
        concat(normalized_host, normalized_path, regexp_replace(query, r"[?&]$", "")),
    )


def extract_alias_targets(url: Column, html: Column) -> Column:
    """Return the absolute URLs of a page's canonical link and refresh redirect, each null if absent.

    Tags inside comments and scripts are ignored.
    """
    markup = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")

    def extract_target(tag_pattern: str, attribute: str) -> Column:
        value_pattern = rf"""(?i)[\s;]{attribute}\s*=\s*["']?\s*([^"'\s>]+)"""
        target = regexp_extract(
            regexp_extract(markup, tag_pattern, 0), value_pattern, 1
        )
        return when(html.rlike(tag_pattern), replace(target, lit("&amp;"), lit("&")))

    links = array(
        extract_target(_CANONICAL_TAG_PATTERN, "href"),
        extract_target(_REFRESH_TAG_PATTERN, "url"),
    )
    return transform(links, lambda link: resolve_url(url, link))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL; null for a null or empty link."""
    origin = regexp_extract(base, r"^[^:]*://[^/?#]*", 0)
    link_path = regexp_extract(link, r"^[^?#]*", 0)
    base_dir = when(link.startswith("/"), "").otherwise(
        regexp_replace(path(base), r"[^/]+$", "")
    )
    segments = split(regexp_replace(concat(base_dir, link_path), "^/", ""), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), _apply_path_segment
    )
    query_and_fragment = regexp_replace(link, r"^[^?#]*", "")
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(regexp_extract(base, "^[^:]*:", 0), link))
        .when(link.startswith("#"), concat(strip_fragment(base), link))
        .when(link.startswith("?"), concat(origin, path(base), link))
        .when(
            link != "",
            concat(
                origin, lit("/"), array_join(resolved_segments, "/"), query_and_fragment
            ),
        )
    )


def _apply_path_segment(segments: Column, segment: Column) -> Column:
    parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    dot_segment_cases = when(segment == "..", parent).when(segment == ".", segments)
    return dot_segment_cases.otherwise(array_append(segments, segment))


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
