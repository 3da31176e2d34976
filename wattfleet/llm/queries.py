"""Predefined queries over the corpus tables in a data directory. Each takes ``(spark, data_dir)``.

The queries run the operators with standard parameters. Any output is written to a new path in the session's shared
directory. A ``*_SQL`` constant next to a query is its DuckDB equivalent for the columns that SQL can express.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr, lower, lpad, sha2

from wattfleet.llm.chat_format import format_chats, audit_formatted_chats
from wattfleet.llm.columns import WORD_PATTERN, sanitize_text, word_count, split_words
from wattfleet.llm.conversation_repair import repair_conversations, build_repair_report
from wattfleet.llm.decontamination import find_leaks
from wattfleet.llm.lexical_search import search
from wattfleet.llm.mixing import plan_mix
from wattfleet.llm.near_duplicates import find_near_duplicate_groups
from wattfleet.llm.outliers import detect_outliers
from wattfleet.llm.personal_data import PII_TYPES, find_personal_data, format_spans
from wattfleet.llm.postings import TERM_PATTERN
from wattfleet.llm.quality_classifier import CompressionClassifier
from wattfleet.llm.sharding import ShardTable
from wattfleet.llm.substring_dedup import remove_repeated_passages
from wattfleet.llm.token_store import TokenStore
from wattfleet.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_table
from wattfleet.sources.tables import table_path
from wattfleet.workspace import materialize, new_temp_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 64
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def compressed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read back each one's offset, token count and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore.write(
        read_corpus_table(spark, data_dir),
        new_temp_path(spark, "tokens"),
        tokenizer_path,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the outlier filter for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return detect_outliers(read_corpus_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


TEXT_STATISTICS_SQL = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS line, doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [part FOR part IN string_split(body, chr(10)) IF regexp_matches(part, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    placed AS (SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT line, place,
               list(word) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM placed),
    repeated AS (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY line, five) > 1),
    covered AS (SELECT line, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY line)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (line)
"""


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply ``URL_RULES`` to each page, propagating verdicts across aliases from the page or a ``redirects`` log."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_rules_table(spark, URL_RULES),
        redirects,
    )


# Verdicts for pages without aliases.
OWN_VERDICTS_SQL = f"""
    WITH parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part,
               translate(part['host'], '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
               part['path'] AS path
        FROM pages),
    rules(action, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
    ruled AS (
        SELECT *, (SELECT arg_max([action, domain || prefix], length(domain || prefix)) FROM rules
                   WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS own
        FROM parts)
    SELECT page_id, host, path, own[2] AS rule, coalesce(own[1], 'allow') AS verdict FROM ruled
"""


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards, then read them back with their slot and shard."""
    return ShardTable.numbered(SHARDS).write(
        read_corpus_table(spark, data_dir), new_temp_path(spark, "shards")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    sizes_df = read_corpus_table(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix_df = plan_mix(materialize(sizes_df), SOURCE_WEIGHTS)
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "budget"
    )


SOURCE_TARGETS_SQL = r"""
    WITH RECURSIVE sized AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels(step, level) AS (
        SELECT 0, 0::DOUBLE
        UNION ALL
        SELECT step + 1, sum(if(level * weight > 3 * source_size, -2, 1) * source_size)
                         / sum(if(level * weight > 3 * source_size, 0, weight))
        FROM levels, sources WHERE step < (SELECT count(*) FROM sources) GROUP BY step)
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit the classifier on the labels in ``data_dir``, holding out a third of the IDs to measure accuracy."""
    return CompressionClassifier.fit(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_held_out()
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    scored_df = fit_quality_classifier(docs, data_dir).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the matched items, their count and the highest similarity."""
    leaks_df = find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        "array_max(leaks.similarity) AS similarity",
    )


def chat_round_trip(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format the conversations, including any ``extra_turns``, and report the turns and loss masks parsed back."""
    turns = read_corpus_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return audit_formatted_chats(
        format_chats(turns if extra_turns is None else turns.unionByName(extra_turns))
    )


# Markers add 8 characters per turn, and each escaped control string adds 4. Assumes no text already contains an escape.
CHAT_ROUND_TRIP_SQL = r"""
    WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS lines,
               string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss,
               sum(8 + length(role || text) + 4 * len(regexp_extract_all(text, '</?s>|\[/?INST\]')))::BIGINT AS chars
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
           chars AS formatted_chars
    FROM joined
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint over 3-word shingles and the smallest ID in its near-duplicate group.

    Groups are the connected components of fingerprints within a Hamming distance of 2.
    """
    groups_df = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of the unobfuscated PII spans, plus all spans including obfuscated ones."""
    pii_df = find_personal_data(read_corpus_table(spark, data_dir))
    return pii_df.withColumn(
        "plain", expr("filter(spans, span -> NOT span.disguised)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_TYPES
        ),
        sha2(format_spans(col("plain")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        expr("bigint(size(spans) - size(plain)) AS n_disguised"),
    )


def repaired_conversations(
    spark: SparkSession, data_dir: str, turns: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's errors and minimum-cost repair, using ``turns`` if given or else the stored table."""
    stored_df = read_corpus_table(spark, data_dir, "conversations")
    return build_repair_report(
        repair_conversations(stored_df if turns is None else turns), expected=stored_df
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return search(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


RANKED_DOCUMENTS_SQL = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS line, id, is_item, regexp_extract_all(
            translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{TERM_PATTERN}') AS terms
        FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
              UNION ALL SELECT DISTINCT item_id, text, true FROM benchmark)),
    totals AS (SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM texts WHERE NOT is_item AND len(terms) > 0),
    occurrences AS (SELECT line, id, is_item, len(terms) AS n, unnest(terms) AS term FROM texts),
    held AS (SELECT line, id AS doc_id, n, term, count(*) AS tf FROM occurrences WHERE NOT is_item GROUP BY ALL),
    weighed AS (
        SELECT line, doc_id, term,
               floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // n_terms))) AS part
        FROM held, totals),
    scored AS (
        SELECT id AS item_id, doc_id, sum(part)::BIGINT AS score
        FROM weighed JOIN occurrences USING (term) WHERE is_item GROUP BY id, weighed.line, doc_id)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS FIRST))::INT AS rank,
           doc_id, score
    FROM scored WHERE score > 0 QUALIFY rank <= 20
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents, and return word counts and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(read_corpus_table(spark, data_dir))
    remaining_text = array_join(split_words(sanitize_text("kept_text")), " ")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
        FROM documents),
    placed AS (
        SELECT line, doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
        FROM placed),
    judged AS (
        SELECT line, place, word, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
        FROM windows),
    kept AS (
        FROM judged
        QUALIFY bool_or(repeats) OVER (PARTITION BY line ORDER BY place ROWS 49 PRECEDING) IS NOT TRUE)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM texts LEFT JOIN (
        SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY line)
    USING (line)
"""


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
