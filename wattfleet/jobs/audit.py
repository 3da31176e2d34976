"""Read-only reconciliation of the download folder, ledger and stored readings, to run before deleting logs."""

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import Catalog
from wattfleet.functions.sql import exprs
from wattfleet.functions.values import finite_or_null
from wattfleet.sources.downloads import BASENAME, LogFolder
from wattfleet.sources.ledger import read_ledger
from wattfleet.sources.logs import read_logs
from wattfleet.sources.store import READINGS_TABLE, Store, collect_distinct_days
from wattfleet.workspace import materialize

TOLERANCE_W = 0.001

# Values are joined on bins slightly narrower than the tolerance, so a match is at most two bins away and only each
# bin's min and max need comparing. This avoids a quadratic join when many rows share a meter and timestamp.
_POWER_BIN_EXPR = "rint(psys * 1024)"
_NEIGHBOR_BIN_OFFSETS = "array(-2, -1, 0, 1, 2)"

_POINT_KEY = ["meter_id", "ts"]
_COUNT_COLUMNS = ["n_copies", "n_entries", "n_points", "n_missing", "n_differing"]
_STATUS_EXPR = """CASE
    WHEN n_copies = 0 THEN 'gone'
    WHEN n_entries > 0 THEN IF(n_missing > 0, 'incomplete', 'loaded')
    WHEN n_points > 0 AND n_missing = 0 THEN 'unrecorded'
    ELSE 'pending'
END AS status"""


def audit_logs(
    spark: SparkSession, pattern: str, store_path: str, catalog: Catalog
) -> DataFrame:
    """Return one row per ``basename`` found in the logs or the ledger, with its ``status`` and supporting counts.

    ``n_copies`` counts log files and ``n_entries`` counts ledger rows. ``n_points`` counts the distinct (meter,
    timestamp) pairs in the valid lines. Of these, ``n_missing`` have no stored row, and ``n_differing`` have a total
    power that matches none of their stored rows.

    The status is ``gone`` if there is no log file. With ledger entries it is ``loaded``, or ``incomplete`` if points
    are missing. Without them it is ``unrecorded`` if there are points and all are stored, and otherwise ``pending``.
    """
    store = Store(spark, store_path)
    folder = LogFolder(spark, pattern)
    files_df = materialize(folder.listing())
    readings_df = read_logs(
        folder.fetch(files_df), catalog.for_columns(["psys"]), keep=["file_path"]
    )
    logged_df = materialize(
        readings_df.selectExpr(
            f"{BASENAME} AS basename", *_POINT_KEY, "psys"
        ).distinct()
    )
    stored_df = (
        store.read(READINGS_TABLE, collect_distinct_days(logged_df))
        if READINGS_TABLE in store
        else logged_df.limit(0)
    )

    partial_counts_df = (
        _reconcile_points(logged_df, stored_df)
        .unionByName(
            files_df.selectExpr(f"{BASENAME} AS basename", "1 AS n_copies"),
            allowMissingColumns=True,
        )
        .unionByName(
            read_ledger(store).selectExpr("basename", "1 AS n_entries"),
            allowMissingColumns=True,
        )
    )
    counts_df = partial_counts_df.groupBy("basename").agg(
        *exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in _COUNT_COLUMNS))
    )
    return counts_df.selectExpr("basename", _STATUS_EXPR, *_COUNT_COLUMNS)


def _reconcile_points(logged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return one row per basename and point, flagging points that are missing from the store or differ from it.

    Every stored point is also assigned to a sentinel NaN bin, which serves as the existence check.
    """
    bins_df = (
        stored_df.selectExpr(*_POINT_KEY, f"{finite_or_null('psys')} AS psys")
        .selectExpr(
            "*",
            f"explode(array_compact(array(double('nan'), {_POWER_BIN_EXPR}))) AS _cell",
        )
        .groupBy(*_POINT_KEY, "_cell")
        .agg(*exprs("min(psys) AS _low", "max(psys) AS _high", "count(*) AS _rows"))
    )
    candidate_bins = f"array_compact(array_append(transform({_NEIGHBOR_BIN_OFFSETS}, step -> {_POWER_BIN_EXPR} + step), double('nan')))"
    return (
        logged_df.selectExpr("*", f"explode({candidate_bins}) AS _cell")
        .join(bins_df, [*_POINT_KEY, "_cell"], "left")
        .groupBy("basename", *_POINT_KEY, "psys")
        .agg(
            *exprs(
                "count(_rows) > 0 AS _stored",
                "min(least(abs(psys - _low), abs(psys - _high))) AS _gap",
            )
        )
        .selectExpr(
            "*",
            f"_stored AND psys IS NOT NULL AND coalesce(_gap > {TOLERANCE_W}D, true) AS _differs",
        )
        .groupBy("basename", *_POINT_KEY, "_stored")
        .agg(
            *exprs(
                "1 AS n_points",
                "int(NOT _stored) AS n_missing",
                "int(any(_differs)) AS n_differing",
            )
        )
    )
