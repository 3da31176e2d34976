"""Column expressions for parsing URLs and extracting canonical links and refresh redirects from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from wattfleet.llm.columns import bind_once, lower_ascii

_AUTHORITY_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TRACKING_PARAMETER_PATTERN = r"^(?:utm_\w*|fbclid|gclid)="

# Also match comments and scripts so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return lower_ascii(
        regexp_extract(coalesce(url, lit("")), _AUTHORITY_AND_PATH_PATTERN, 1)
    )


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _AUTHORITY_AND_PATH_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, fragment and tracking parameters, which do not identify a page. Null if there is no host."""
    parameters = split(regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1), "&")
    query = array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    return concat(
        nullif(extract_host(url), lit("")),
        greatest(path(url), lit("/")),
        lit("?"),
        query,
    )


def extract_declared_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and refresh redirects."""

    def extract_target(tag: Column) -> Column:
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)""",
            1,
        )
        return when(
            _extract_attribute(tag, "rel").rlike(r"(?i)\bcanonical\b"),
            _extract_attribute(tag, "href"),
        ).when(lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)

    tags = array_remove(regexp_extract_all(html, lit(_HTML_TAG_PATTERN), 1), "")
    targets = transform(
        tags, lambda tag: replace(trim(extract_target(tag)), lit("&amp;"), lit("&"))
    )
    return F.filter(targets, lambda target: target != "")


def resolve(link: Column, base_url: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    scheme = regexp_extract(base_url, r"^[^:]*+:", 0)
    link_path, query_and_fragment = (
        regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = greatest(regexp_extract(path(base_url), r"(?s)^.*/", 0), lit("/"))
    merged_path = (
        when(link_path == "", path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, link_path))
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+:"), link)
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.rlike(r"^(?:#|\z)"), concat(substring_index(base_url, "#", 1), link))
        .otherwise(
            concat(
                scheme,
                lit("//"),
                extract_host(base_url),
                bind_once(merged_path, _remove_dot_segments),
                query_and_fragment,
            )
        )
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(absolute_path.contains("/."), normalized_path).otherwise(absolute_path)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)""", 1
    )
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")
