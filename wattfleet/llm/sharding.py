"""Assign rows to shards with a permutation-based lookup table (Maglev hashing; Eisenbud et al., 2016).

Each shard owns an equal share of the table, to within one slot. Adding or removing a shard reassigns few rows beyond
the required minimum.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from wattfleet.llm.columns import pack_row, unpack_row
from wattfleet.scaling.skew import apply_by_group_size

# The lookup table is broadcast, so larger sizes are rejected.
MAX_SLOTS = 1 << 22
DEFAULT_SLOTS = 65_537


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table. ``owners[slot]`` is the name of the shard for keys that hash to that slot."""

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls, shard_names: Iterable[str], num_slots: int = DEFAULT_SLOTS
    ) -> ShardTable:
        """Build the table round-robin, assigning each shard its most preferred free slot until none remain.

        ``num_slots`` must be prime and must stay fixed for assignments to remain stable when shards change. Do not
        derive it from the current shard count; allow about 100 slots per shard at the maximum expected count. The
        order of ``shard_names`` does not matter.
        """
        names = sorted(shard_names)
        if not names or not all(names) or len(set(names)) < len(names):
            raise ValueError("Give at least one shard, and a name of its own to each")
        if not len(names) <= num_slots <= MAX_SLOTS or not _is_prime(num_slots):
            raise ValueError(
                f"The number of slots must be a prime from {len(names)} to {MAX_SLOTS}, not {num_slots}"
            )

        owners = [""] * num_slots
        round_robin = itertools.cycle(
            [(name, _iter_preferred_slots(name, num_slots)) for name in names]
        )
        for name, preferred_slots in itertools.islice(round_robin, num_slots):
            owners[next(slot for slot in preferred_slots if not owners[slot])] = name
        return cls(tuple(owners))

    @classmethod
    def numbered(cls, num_shards: int, num_slots: int = DEFAULT_SLOTS) -> ShardTable:
        return cls.fill(
            (f"shard-{index:05d}" for index in range(num_shards)), num_slots
        )

    def place(
        self, rows: DataFrame, key_col: str = "doc_id", repeats_apart: bool = False
    ) -> DataFrame:
        """Add ``slot`` and ``shard`` columns using one hash and a broadcast lookup, with no shuffle.

        Assignment depends only on ``key_col``, not on the text. Rows with equal keys share a shard, and null is
        treated as a regular key. With ``repeats_apart``, duplicate non-null keys are salted so that every row after
        the first is assigned independently; only rows with duplicate keys are shuffled, to number them. Empty input
        returns no rows.
        """
        lookup_table = pa.table(
            {
                "slot": pa.array(range(len(self.owners)), pa.int32()),
                "shard": self.owners,
            }
        )
        # xxhash64 ignores nulls, so a null salt leaves the key's hash unchanged.
        keyed_df = pack_row(rows, key=col(key_col), repeat=lit(None).cast("int"))
        if repeats_apart:
            keyed_df = apply_by_group_size(
                keyed_df, ["key"], lambda df: df, _with_duplicate_index, limit=1
            )
        slotted_df = keyed_df.withColumn(
            "slot", pmod(xxhash64("key", "repeat"), lit(len(self.owners))).cast("int")
        )
        return unpack_row(
            slotted_df.join(
                broadcast(rows.sparkSession.createDataFrame(lookup_table)), "slot"
            ),
            "slot",
            "shard",
        )

    def gather(
        self, rows: DataFrame, key_col: str = "doc_id", repeats_apart: bool = False
    ) -> DataFrame:
        """Assign shards as in ``place``, then rebalance by shard. A large shard is split across several tasks."""
        return (
            self.place(rows, key_col, repeats_apart)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", "slot")
        )

    def write(self, rows: DataFrame, path: str, key_col: str = "doc_id") -> DataFrame:
        """Write the rows to a new Parquet table with one partition per non-empty shard, and return that table."""
        sharded_df = self.gather(rows, key_col)
        sharded_df.write.partitionBy("shard").parquet(path)
        return rows.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _with_duplicate_index(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        rows.drop("count")
        .withColumn("repeat", row_number)
        .withColumn("repeat", expr("nullif(repeat, 1)"))
    )


def _iter_preferred_slots(shard_name: str, num_slots: int) -> Iterator[int]:
    """Yield each slot once, in the shard's preference order. The table size is prime, so any stride covers it."""
    offset = xxhash.xxh64_intdigest(shard_name.encode(), seed=1) % num_slots
    stride = xxhash.xxh64_intdigest(shard_name.encode(), seed=2) % (num_slots - 1) + 1
    return ((offset + i * stride) % num_slots for i in range(num_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
