"""Builders for small test inputs. All serial numbers, readings and device responses are synthetic."""

import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattfleet.scaling.limits import ConfigLimit
from wattfleet.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2024, 3, 8)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return START_TIME + timedelta(days=days, seconds=seconds)


@contextmanager
def limited(spark: SparkSession, limit: ConfigLimit, value: int) -> Iterator[None]:
    spark.conf.set(limit.setting, value)
    try:
        yield
    finally:
        spark.conf.unset(limit.setting)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a table name in ``SCHEMAS`` or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_meter_readings(
    spark: SparkSession,
    times: Sequence[datetime | str],
    meter_id: str = "A",
    **measures: Sequence,
) -> DataFrame:
    """Create readings for a single meter, with ``seq`` assigned in input order."""
    schema = ", ".join(
        [
            "seq BIGINT",
            "meter_id STRING",
            "ts TIMESTAMP_NTZ",
            *(f"{name} DOUBLE" for name in measures),
        ]
    )
    timestamps = [
        datetime.fromisoformat(time) if isinstance(time, str) else time
        for time in times
    ]
    records = zip(timestamps, *measures.values(), strict=True)
    return table(
        spark, schema, ((seq, meter_id, *row) for seq, row in enumerate(records))
    )


def replicate_for_meters(readings_df: DataFrame, num_meters: int) -> DataFrame:
    """Replicate the readings for each of the meters M0, M1, ..."""
    meter_ids_expr = (
        f"transform(sequence(0, {num_meters - 1}), number -> 'M' || number)"
    )
    return readings_df.drop("meter_id").selectExpr(
        "*", f"explode({meter_ids_expr}) AS meter_id"
    )


def readings_from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert pandas power readings to a Spark DataFrame in random row order, preserving NaN values."""
    shuffled = pdf.sample(frac=1, random_state=0)[["seq", "meter_id", "ts", "p1"]]
    return table(
        spark,
        "seq BIGINT, meter_id STRING, ts TIMESTAMP_NTZ, p1 DOUBLE",
        shuffled.itertuples(index=False),
    )


def make_edge_case_readings(seed: int = 0) -> pd.DataFrame:
    """Generate sorted readings that cover edge cases.

    Includes many duplicate timestamps, sparse days, missing values, a single-reading meter and an all-NaN meter.
    """
    rng = np.random.default_rng(seed)
    offsets_by_meter = {
        "busy": np.concatenate(
            [rng.integers(0, 3 * 86_400, 200), np.full(130, 86_400 + 77)]
        ),
        "sparse": rng.integers(0, 25 * 86_400, 45),
        "single": np.array([5]),
        "blank": np.arange(3) * 50_000,
    }
    pdf = pd.concat(
        pd.DataFrame({"meter_id": meter, "second": offsets})
        for meter, offsets in offsets_by_meter.items()
    )
    pdf["ts"] = START_TIME + pd.to_timedelta(pdf.pop("second"), unit="s")
    pdf["seq"] = rng.permutation(len(pdf))
    power = np.round(rng.normal(800, 900, len(pdf)), 2)
    power[(rng.random(len(pdf)) < 0.1) | (pdf["meter_id"] == "blank")] = NAN
    power[pdf["meter_id"] == "single"] = 42.0
    pdf["p1"] = power
    return pdf.sort_values(["meter_id", "ts", "seq"], ignore_index=True)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    arrow_table = (df.selectExpr(*columns) if columns else df).toArrow()
    tuples = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def count_rows_on_disk(*path: str | Path) -> int:
    """Count the rows in all Parquet files under a directory, including superseded rows."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(*path).rglob("*.parquet")
    )


def to_sorted_pandas(df: DataFrame, *sort_keys: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_keys or ("meter_id", "ts", "seq")), ignore_index=True)
    )


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def floats_to_words(*values: float) -> list[int]:
    return list(
        struct.unpack(f">{2 * len(values)}H", struct.pack(f">{len(values)}f", *values))
    )


def make_register_block(
    seq: int, start: int, words: Sequence[int], second: int = 0, code: int | None = 4
) -> tuple:
    return seq, "A", at(second), code, start, len(words), list(words)


def make_device_config_block(
    seq: int, second: int = 0, changes: Mapping[int, int] | None = None
) -> tuple:
    """Build a valid configuration register block for meter TM00000001. ``changes`` overrides words by index."""
    words = [0] * 33
    words[0:5] = words[24:29] = struct.unpack(">5H", b"TM00000001")
    for index, value in {5: 8, 7: 213, 11: 1, 17: 2, 18: 1, **(changes or {})}.items():
        words[index] = value
    return make_register_block(seq, 0x500, words, second)


def make_coil_frame(seq: int, second: int, *set_bits: int, length: int = 40) -> tuple:
    return seq, "A", at(second), 1, [bit in set_bits for bit in range(length)]


def make_xml_payload(
    params: Mapping[int, object] | None = None,
    count: int = 167,
    clock: str = "8/3/2024 0:00:00",
) -> str:
    params_xml = "".join(
        f"<param{number}>{value}</param{number}>"
        for number, value in (params or {}).items()
    )
    return f"<root><sn>A</sn><paracnt>{count}</paracnt><datet>{clock}</datet>{params_xml}</root>"
