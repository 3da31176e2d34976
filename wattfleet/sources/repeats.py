"""Deduplicate incoming captures against a store, no matter how late a capture is redelivered."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattfleet.functions.sql import literal
from wattfleet.functions.times import DAY_EXPR
from wattfleet.sources.store import Store

HIGH_WATER_MARK = "high_water"


@dataclass(frozen=True)
class DedupLookback:
    """The range to scan for duplicates of a batch: the ``days`` partitions, with ``seq`` from ``first`` to ``last``.

    Duplicates of a capture have the same ``seq`` and day, so the rest of the store can be skipped.
    """

    store: Store
    days: Sequence[str]
    first: int | None
    last: int | None
    high_water: int | None

    @classmethod
    def for_all(cls, store: Store, captures: DataFrame) -> DedupLookback:
        """Build a lookback that treats every capture as a potential duplicate."""
        return cls._up_to(store, captures, "seq")

    @classmethod
    def for_late(cls, store: Store, captures: DataFrame) -> DedupLookback:
        """Build a lookback that covers only captures at or below the store's ``seq`` high-water mark.

        An in-order batch reads no stored data. Use this only for stores where every batch is committed together with
        its lookback's ``notes``.
        """
        return cls._up_to(
            store, captures, f"bigint({literal(store.notes.get(HIGH_WATER_MARK))})"
        )

    @property
    def notes(self) -> dict[str, int | None]:
        return {HIGH_WATER_MARK: self.high_water}

    def stored(self, table: str) -> DataFrame | None:
        """Return the stored rows that may duplicate the captures, or ``None`` if the table cannot have any."""
        if not self.days or table not in self.store:
            return None
        return (
            self.store.read(table, self.days)
            .filter(col("seq").between(self.first, self.last))
            .drop("day")
        )

    def not_yet_in(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. They must derive from this lookback's captures."""
        existing_df = self.stored(table)
        return (
            rows
            if existing_df is None
            else rows.join(existing_df.select(*key), list(key), "left_anti")
        )

    @classmethod
    def _up_to(
        cls, store: Store, captures: DataFrame, max_seq_expr: str
    ) -> DedupLookback:
        range_aggs = (f"collect_set(string({DAY_EXPR}))", "min(seq)", "max(seq)")
        filtered_aggs = (
            f"{aggregate} FILTER (WHERE seq <= {max_seq_expr})"
            for aggregate in range_aggs
        )
        days, first_seq, last_seq, batch_max_seq = captures.selectExpr(
            *filtered_aggs, "max(seq)"
        ).first()
        high_water_marks = [
            seq
            for seq in (batch_max_seq, store.notes.get(HIGH_WATER_MARK))
            if seq is not None
        ]
        return cls(
            store, days, first_seq, last_seq, max(high_water_marks, default=None)
        )


def not_yet_in(
    store: Store, table: str, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in the table, without relying on a high-water mark."""
    return (
        DedupLookback.for_all(store, rows).not_yet_in(table, rows, key)
        if table in store
        else rows
    )
