"""Catalogs of meter measures and alarm coils.

The catalogs are small and static. They are kept on the driver as Python objects because they determine the query
plan: which columns exist, and the position of each value in a meter response.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

MEASURE_GROUPS = ("real_time", "total", "tariff1", "tariff2", "partial", "balance")
STATE_GROUP = "state"
PHASES = ("1", "2", "3", "sys")
WORDS_PER_FLOAT = 2
MAX_CATALOG_ROWS = 1000

MEASURE_SCHEMA = """
    measure STRING, api_no BIGINT, code STRING, csv_code STRING, descr STRING, unit STRING, phases ARRAY<STRING>,
    measure_group STRING, is_signed BOOLEAN, int_addr INT, int_words INT, int_divisor INT, ieee_addr INT"""


class Measure(NamedTuple):
    """A quantity reported by a meter, with its identifiers and register addresses."""

    measure: str
    api_no: int
    code: str
    csv_code: str
    descr: str
    unit: str | None
    phases: Sequence[str]
    measure_group: str
    is_signed: bool
    int_addr: int
    int_words: int
    int_divisor: int
    ieee_addr: int | None


class Coil(NamedTuple):
    """A named alarm bit and the measure it monitors, if any."""

    code: str
    bit_no: int
    descr: str
    measure: str | None


class Catalog:
    """A meter's measures, sorted by API number."""

    def __init__(self, measures: Iterable[Measure]):
        self.measures = sorted(measures, key=lambda entry: entry.api_no)
        invalid_names = [
            entry.measure for entry in self.measures if not entry.measure.isidentifier()
        ]
        if invalid_names:
            raise ValueError(
                f"Measure names must be plain column names: {invalid_names}"
            )

    @classmethod
    def from_table(cls, df: DataFrame) -> Catalog:
        return cls(Measure(*row) for row in _collect_catalog_rows(df, Measure._fields))

    @property
    def logged(self) -> list[Measure]:
        """The measures written to logs and stores: all except the meter state group."""
        return [entry for entry in self.measures if entry.measure_group != STATE_GROUP]

    def find(self, name: str | int) -> Measure:
        """Look up a measure by exact match on its API number, symbolic code or CSV code."""
        for entry in self.measures:
            if str(name) in (str(entry.api_no), entry.code, entry.csv_code):
                return entry
        raise ValueError(f"Unknown measure {name!r}")

    def resolve(self, names: Sequence[str | int] = ()) -> list[Measure]:
        """Return the named measures in the given order, or all logged measures if ``names`` is empty."""
        return [self.find(name) for name in names] or self.logged

    def for_columns(self, columns: Iterable[str]) -> list[Measure]:
        """Return the measures for these column names, in the given order."""
        measures_by_column = {entry.measure: entry for entry in self.measures}
        return [measures_by_column[column] for column in columns]

    def in_group(self, group: str) -> list[Measure]:
        if group not in MEASURE_GROUPS:
            raise ValueError(
                f"Unknown measure group {group!r}; choose from {', '.join(MEASURE_GROUPS)}"
            )
        return [entry for entry in self.measures if entry.measure_group == group]

    def on_phase(self, phase: str) -> list[Measure]:
        """Return the measures for a phase. A line-to-line voltage belongs to both of its phases."""
        if phase not in PHASES:
            raise ValueError(
                f"Unknown phase {phase!r}; choose from {', '.join(PHASES)}"
            )
        return [entry for entry in self.measures if phase in entry.phases]

    def held_by(self, readings_df: DataFrame) -> Catalog:
        """Return a catalog of only the measures that have a column in ``readings_df``."""
        columns = set(readings_df.columns)
        return Catalog(entry for entry in self.measures if entry.measure in columns)


def coils_from_table(df: DataFrame) -> list[Coil]:
    return sorted(
        (Coil(*row) for row in _collect_catalog_rows(df, Coil._fields)),
        key=lambda coil: coil.bit_no,
    )


def column_names(measures: Iterable[Measure]) -> list[str]:
    return [entry.measure for entry in measures]


def to_broadcast_df(spark: SparkSession, measures: Sequence[Measure]) -> DataFrame:
    """Return the measures as a DataFrame with a broadcast hint. Catalog size is checked at load time."""
    arrow_table = pa.table(
        {
            field: [getattr(entry, field) for entry in measures]
            for field in Measure._fields
        }
    )
    return broadcast(spark.createDataFrame(arrow_table, MEASURE_SCHEMA))


def _collect_catalog_rows(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    rows = df.selectExpr(*columns).take(MAX_CATALOG_ROWS + 1)
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"A catalog may hold at most {MAX_CATALOG_ROWS} rows")
    return rows
