"""Five-stage pipeline from raw documents to sharded training text. Each stage reads the previous stage's full output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names. Every stage
processes texts of any length in full and returns an empty DataFrame for empty input.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, length, xxhash64

from wattfleet.folders import Folder
from wattfleet.llm.benchmark_index import LeakRule
from wattfleet.llm.decontamination import decontaminate
from wattfleet.llm.mixing import mix_documents
from wattfleet.llm.near_duplicates import drop_near_duplicates
from wattfleet.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    fit_quality_classifier,
)
from wattfleet.llm.sharding import ShardTable
from wattfleet.sources.outputs import replace_output
from wattfleet.workspace import new_temp_path

SHINGLE_WORDS, RADIUS = 3, 2
LEAK_RULE = LeakRule()

_INPUT_TABLES = ("documents", "labels", "benchmark")
_RUN_METADATA_FILE = "_run.json"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the compression classifier scores below 0.5. Null text is scored as an empty string."""
    return fit_quality_classifier(docs, sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Exact duplicate rows form a cluster, as do texts with no words.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, RADIUS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"), LEAK_RULE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents so that each source meets its target share of words.

    A null source counts as a source of its own. Texts with no words are dropped.
    """
    mixed_df = mix_documents(docs, SOURCE_WEIGHTS)
    return (
        mixed_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``slot`` and ``shard`` columns and co-locate the rows of each shard.

    Copies of a document from different epochs are spread out so that training does not see them consecutively. Rows
    with a null id share one slot.
    """
    return ShardTable.numbered(SHARDS).gather(docs, repeats_apart=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet and reading it back.

    Tables are written to ``output_folder``, or to a new directory in the shared folder; the last is partitioned by
    shard. A table is committed under its stage name only once complete, and existing tables are reused, so an
    interrupted run resumes when given the same folder. Raises ``ValueError`` if the folder was initialized with
    different input files or parameters.
    """
    output = Folder(spark, output_folder or new_temp_path(spark, "corpus"))
    _claim_output_folder(output, _build_run_metadata(spark, sf_dir))
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if output.exists(name):
            docs = spark.read.parquet(f"{output.path}/{name}")
        else:
            partition_col = "shard" if stage is place_in_shards else None
            docs = replace_output(
                stage(spark, docs, sf_dir), output.path, name, by=partition_col
            )
    return docs


def _build_run_metadata(spark: SparkSession, sf_dir: str) -> str:
    """Return JSON with the run parameters and a checksum of each input table's file paths, sizes and mtimes."""
    metadata = {
        "parameters": repr((SHINGLE_WORDS, RADIUS, LEAK_RULE, SOURCE_WEIGHTS, SHARDS))
    }
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    for name in _INPUT_TABLES:
        file_hashes_df = (
            read_corpus_table(spark, sf_dir, name)
            .select(file_hash.alias("file"))
            .distinct()
        )
        metadata[name] = file_hashes_df.agg(bit_xor("file")).first()[0]
    return json.dumps(metadata)


def _claim_output_folder(output: Folder, run_metadata: str) -> None:
    if not output.exists(_RUN_METADATA_FILE) and not any(
        output.exists(name) for name, _ in STAGES
    ):
        output.create_text(_RUN_METADATA_FILE, run_metadata)
    if output.read_text(_RUN_METADATA_FILE) != run_metadata:
        raise ValueError(
            f"{output.path} holds a run on other input or with other parameters; choose a new folder"
        )
