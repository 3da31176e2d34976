"""Filter pages by URL, including aliases that serve the same content.

URLs linked by redirects or canonical links form a *connected component*. A rule that blocks one URL blocks the rest
of its component, unless another rule explicitly allows one of them. Only DataFrame operations are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    raise_error,
    sequence,
    size,
    split,
    when,
)

from wattfleet.llm.columns import lower_ascii
from wattfleet.llm.components import connected_components, with_component
from wattfleet.llm.joins import salted_left_join
from wattfleet.llm.urls import (
    normalize_url,
    extract_declared_aliases,
    extract_host,
    path,
    resolve,
)
from wattfleet.scaling.skew import attach, find_skewed_groups
from wattfleet.workspace import materialize

ALLOW, BLOCK = "allow", "block"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a small collection of (action, host, path) tuples."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    return spark.tvf.explode(rules_array).selectExpr(
        "col[0] AS action", "col[1] AS host", "col[2] AS path"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` for each row of ``pages``.

    A row of ``rules`` (``action``, ``host``, ``path``) matches URLs on its host or any subdomain that have its path
    as a prefix. The longest match becomes the page's ``rule`` and sets the verdict; allow wins ties. A page with no
    match inherits the ``alias_rule`` of its component, where any allow takes precedence over all blocks. Pages with
    neither are allowed.

    Components are built from the canonical links and refresh redirects in ``html``, the rows of ``redirects``
    (``url``, ``target``), and URLs that normalize to the same value. A URL propagates its rule to its aliases even
    if it has no row in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path, and no aliases. Null html declares no aliases.
    Rules without a host and redirects with a null endpoint are ignored, and an unknown action raises an error.
    Duplicate rows are preserved, empty input returns no rows, and extra columns are ignored. Long URLs and pages are
    not truncated.
    """
    # Materialize so that the html is scanned only once.
    pages = materialize(
        pages.select(
            "page_id", "url", extract_declared_aliases(col("html")).alias("targets")
        )
    )
    links = pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(
        links.select("url", resolve(col("target"), col("url")).alias("target"))
    )
    components = connected_components(
        links.select(
            normalize_url(col("url")).alias("a"),
            normalize_url(col("target")).alias("b"),
        )
    )

    urls = pages.select("url").union(links.select(explode(array("url", "target"))))
    matched_urls = materialize(_match_best_rules(urls, rules))
    component_verdicts = (
        _with_alias_component(matched_urls, components)
        .groupBy("component")
        .agg(F.min("own").alias("inherited"))
    )

    page_components = materialize(
        _with_alias_component(pages.select("page_id", "url"), components)
    )
    joined_df = salted_left_join(
        page_components,
        materialize(component_verdicts),
        "component",
        find_skewed_groups(page_components, ["component"]),
    )
    return salted_left_join(
        joined_df, matched_urls, "url", find_skewed_groups(page_components, ["url"])
    ).select(
        "page_id",
        extract_host(col("url")).alias("host"),
        path(col("url")).alias("path"),
        "own.rule",
        coalesce("own.action", "inherited.action", lit(ALLOW)).alias("verdict"),
        when(col("own").isNull(), col("inherited.rule")).alias("alias_rule"),
    )


def _with_alias_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return with_component(
        df.withColumn("address", normalize_url(col("url"))), "address", components
    ).drop("address")


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``url`` with its best action and rule in ``own``, using an equi-join on domain suffixes."""
    invalid_action_error = raise_error(
        lit(f"The action of a rule must be {ALLOW} or {BLOCK}")
    )
    rules = rules.filter("host != ''").select(
        when(col("action").isin(ALLOW, BLOCK), col("action"))
        .otherwise(invalid_action_error)
        .alias("action"),
        lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    max_labels = rules.agg(F.max(_count_domain_labels(col("domain")))).first()[0] or 1

    parsed_urls = urls.select(
        "url", extract_host(col("url")).alias("host"), path(col("url")).alias("path")
    )
    label_count = explode(
        sequence(lit(1), least(_count_domain_labels(col("host")), lit(max_labels)))
    )
    domain_suffixes = parsed_urls.withColumn("labels", label_count).withColumn(
        "domain", expr("substring_index(host, '.', -labels)")
    )
    matches = attach(domain_suffixes, rules, ["domain"]).filter(
        "startswith(path, prefix)"
    )
    matches_with_rule = matches.withColumn("rule", concat("domain", "prefix"))
    return matches_with_rule.groupBy("url").agg(
        expr("min_by(struct(action, rule), (-length(rule), action, rule)) AS own")
    )


def _count_domain_labels(domain: Column) -> Column:
    return size(split(domain, r"\."))
