"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables. ``shards`` has one row per shard, containing its document ids, their
token counts and its grammar, serialized with ``Grammar.to_bytes``. A *part* is the sequence of shards written by one
task. ``parts`` records each part's offset in the stream and is written last, so its presence marks a complete store.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wattfleet.llm.batches import to_binary_array, split_batch
from wattfleet.llm.columns import sanitize_text
from wattfleet.llm.grammar import Grammar
from wattfleet.llm.models import broadcast_model
from wattfleet.llm.tokenizing import TextEncoder
from wattfleet.scaling.skew import attach

Batches = Iterator[pa.RecordBatch]

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "grammar": pa.binary(),
    }
)

# Parquet's defaults assume small rows: the writer would buffer 100 shards in memory before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Number of shards tokenized per call, to amortize the cost of the encoder's cache lookup.
_SHARDS_PER_CALL = 6


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        tokenizer_file: str,
        eos_id: int = 0,
        shard_bytes: int = 1 << 20,
    ) -> TokenStore:
        """Tokenize each ``text``, append ``eos_id``, and write the ids to a new store in ascending ``doc_id`` order.

        Each shard holds about ``shard_bytes`` of text; a longer document is stored unsplit in a larger shard. A null
        or empty text is encoded as just ``eos_id``. Null ``doc_id`` values sort last, and rows with the same ``doc_id``
        are all written, ordered by text hash. Empty input produces an empty store. Other columns are ignored.
        """
        store = cls(docs_df.sparkSession, path)
        # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
        encoder = broadcast_model(
            store.spark, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
        )

        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        shards_df = (
            docs_df.select(col("doc_id").cast("long"), "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(
                spark_partition_id().alias("part"),
                "doc_id",
                sanitize_text("text").alias("text"),
            )
            .mapInArrow(
                lambda batches: _compress_partition(
                    batches, encoder.value, eos_id, shard_bytes
                ),
                from_arrow_schema(_SHARD_SCHEMA),
            )
        )
        shards_df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(f"{path}/shards")

        # The unpartitioned window is safe: it sees only one row per task of the job above.
        part_sizes_df = (
            store._stored_shards()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        part_sizes_df.withColumn("part_start", part_start).write.parquet(
            f"{path}/parts"
        )
        return store

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its ``start`` offset in the token stream."""
        return self._placed(self._stored_shards())

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) for every document."""
        shards_df = self.shards().select("start", "doc_ids", "doc_tokens", "grammar")
        return shards_df.mapInArrow(
            _expand_documents,
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

        Only the overlapping parts are read, and only the grammar symbols that cover the range are expanded.
        """
        overlapping_parts_df = self._parts().where(
            f"part_start < {stop:d} AND part_start + n_tokens > {start:d}"
        )
        first_part, last_part = overlapping_parts_df.selectExpr(
            "min(part)", "max(part)"
        ).first()
        shards_df = self._placed(
            self._stored_shards().where(col("part").between(first_part, last_part))
        ).selectExpr(
            "start",
            f"greatest({start:d} - start, 0) AS low",
            f"least({stop:d} - start, n_tokens) AS high",
            "grammar",
        )
        return shards_df.where("low < high").mapInArrow(
            _expand_ranges, "start BIGINT, ids ARRAY<BIGINT>"
        )

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{self.path}/shards"
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(
            "part INT, n_tokens BIGINT, part_start BIGINT"
        ).parquet(f"{self.path}/parts")

    def _placed(self, shards_df: DataFrame) -> DataFrame:
        joined_df = attach(shards_df, self._parts().drop("n_tokens"), ["part"])
        return joined_df.withColumn("start", col("part_start") + col("offset")).drop(
            "part_start"
        )


def _compress_partition(
    batches: Batches, encoder: TextEncoder, eos_id: int, shard_bytes: int
) -> Batches:
    offset = 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in split_batch(batch["text"], _SHARDS_PER_CALL * shard_bytes)
    ):
        token_ids, doc_offsets = encoder.encode(docs["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], eos_id)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        for row_slice in split_batch(docs["text"], shard_bytes):
            shard_token_ids = token_ids[
                doc_offsets[row_slice.start] : doc_offsets[row_slice.stop]
            ]
            shard = {
                "part": docs["part"][0].as_py(),
                "offset": offset,
                "n_tokens": len(shard_token_ids),
                "doc_ids": docs["doc_id"][row_slice].to_pylist(),
                "doc_tokens": np.diff(doc_offsets)[row_slice],
                "grammar": Grammar.compress(shard_token_ids).to_bytes(),
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
            offset += len(shard_token_ids)


def _iter_shards(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row_index, 1).to_pylist()[0]
        for batch in batches
        for row_index in range(len(batch))
    )


def _expand_documents(batches: Batches) -> Batches:
    for shard in _iter_shards(batches):
        doc_offsets = np.cumsum([0, *shard["doc_tokens"]])
        token_ids = Grammar.from_bytes(shard["grammar"]).expand(0, doc_offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_binary_array(token_ids, doc_offsets * token_ids.itemsize),
            }
        )


def _expand_ranges(batches: Batches) -> Batches:
    for shard in _iter_shards(batches):
        token_ids = Grammar.from_bytes(shard["grammar"]).expand(
            shard["low"], shard["high"]
        )
        yield pa.record_batch(
            {
                "start": [shard["start"] + shard["low"]],
                "ids": [token_ids.astype(np.int64)],
            }
        )
