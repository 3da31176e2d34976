"""Unsupervised quality filtering: flag documents whose text statistics are outliers within their peer group.

A peer group shares a language and a source. Its center and covariance are estimated robustly, so even a sizable
fraction of low-quality documents does not widen the accepted range. Only DataFrame operations are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, sqrt, to_json

from wattfleet.functions.sql import array
from wattfleet.llm.robust_covariance import RobustCovariance
from wattfleet.llm.text_statistics import text_statistics
from wattfleet.workspace import materialize

BASE_FAILED_EXPR = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Feature expressions, transformed to be approximately normal, each mapped to a lower bound on its spread.
# Proportions use the arcsine square root transform. Pseudocounts keep one word from dominating a short text.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln((word_chars + 100) / (n_words + 20))": 0.05,
    "asin(sqrt(n_symbols / (word_chars + 100)))": 0.03,
    "asin(sqrt((n_capitals + 2) / (word_chars + 100)))": 0.03,
    "asin(sqrt(n_dup_lines / (n_lines + 4)))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}

_LEVELS = ("corpus", "language", "peers")


def detect_outliers(
    docs: DataFrame,
    quantile: float = 0.9999,
    support_fraction: float = 0.75,
    shrinkage_docs: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics``, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    Texts with under 10 words or over 20% repeated words, including null and empty texts, fail the base check. They
    have a null distance and are excluded from all estimates. The rest are kept if they lie within ``quantile`` of the
    minimum covariance determinant estimate, fitted on the most typical ``support_fraction`` of their peer group.

    Each language-source pair has its own estimate, regardless of size. It is shrunk smoothly towards the language
    estimate, with equal weight at ``shrinkage_docs`` documents, and the language estimate towards the corpus estimate.
    A source's own distribution thus gains weight with its size, and a lone outlier cannot define its own baseline.

    A null language or source is treated as a regular value. Statistics cover the full text, however long. Duplicate
    rows are each counted and returned, even when all rows of a source are tied. Empty input returns no rows, and other
    columns are ignored.
    """
    lang_and_source = F.array(col("lang").cast("string"), col("source").cast("string"))
    group_keys = (
        to_json(F.slice(lang_and_source, 1, depth)).alias(level)
        for depth, level in enumerate(_LEVELS)
    )
    stats_df = docs.select(
        "doc_id", *group_keys, inline(F.array(text_statistics("text")))
    )
    stats_df = materialize(stats_df.withColumn("base_failed", expr(BASE_FAILED_EXPR)))

    features_df = stats_df.filter("NOT base_failed").withColumn(
        "x", expr(array(FEATURES))
    )
    estimator = RobustCovariance(list(FEATURES.values()), support_fraction)
    scored_df = estimator.distances(
        materialize(features_df), _LEVELS, shrinkage_docs
    ).withColumns(
        {
            "kept": col("distance") <= estimator.cutoff(quantile),
            "distance": sqrt("distance"),
        }
    )
    failed_df = stats_df.filter("base_failed").withColumn("kept", lit(False))
    output_cols = [*stats_df.drop(*_LEVELS).columns, "kept", "distance"]
    return scored_df.unionByName(failed_df, allowMissingColumns=True).select(
        *output_cols
    )
