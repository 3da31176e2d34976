"""Builders for small test corpora. All texts are synthetic, generated from random syllables."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMN_NAMES = """
    row key count size group x distance origin position epoch taken component fingerprint digest copy rest found spans
    leaks score slot SHARD part offset start end segment level host path rule own quality draw a.b
""".split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe du an el or is um ber sta fen".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema | dict
) -> DataFrame:
    schema = pa.schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return table(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank, long and Unicode texts, a duplicate row and a duplicate id."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n\x0b\x0c\r", "en", "web"),
        (4, generate_text(4), None, "web"),
        (5, generate_text(5), "en", None),
        (None, generate_text(6), "en", "web"),
        (7, generate_text(7), "de", "books"),
        (7, generate_text(7), "de", "books"),
        (8, generate_text(8), "en", "web"),
        (8, generate_text(9), "en", "web"),
        (-9, generate_text(10, 60_000), "en", "books"),
        (2**62, "ÄÖ Straße İ 漢字 😀 x\x00y \u0085z", "zz", ""),
        (11, "x" * 50_000, "en", "web"),
        (12, "Two Words", "en", "web"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMN_NAMES if name not in df.columns}
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, for comparison with the output of ``sort_rows``."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def run_duckdb_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return pa.table(conn.sql(sql))
