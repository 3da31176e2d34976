"""Analysis job: available measures, summary statistics and recipe tables for a time range of a store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import Catalog
from wattfleet.folders import Folder
from wattfleet.jobs.maintenance import read_stored
from wattfleet.operators.recipes import RECIPES, Settings, apply_recipe
from wattfleet.operators.selection import filter_by_range
from wattfleet.operators.statistics import QUARTILES, list_available_measures, describe
from wattfleet.readings import PHASE_POWER_COLUMNS, resolve_measure_columns
from wattfleet.scaling.census import TableStats
from wattfleet.sources.outputs import replace_outputs, archive_output

MEASURES, STATISTICS = "measures", "statistics"


def analyze(
    spark: SparkSession,
    store_path: str,
    output_folder: str,
    catalog: Catalog,
    range_text: str = "",
    measures: Sequence[str] = PHASE_POWER_COLUMNS,
    percentiles: Sequence[float] = QUARTILES,
    recipes: Sequence[str] = tuple(RECIPES),
    settings: Settings = Settings(),
    today: date | None = None,
) -> dict[str, DataFrame]:
    """Analyze a time range of a store, write Parquet tables to ``output_folder``, and return them read back from it.

    The ``measures`` table lists the measures each meter logged in the range, and the ``statistics`` table summarizes
    all of them at the given ``percentiles``. Each recipe in ``recipes`` adds a table of the same name, computed for
    the selected ``measures``.

    Readings outside the range are ignored, and the store is not modified. A rerun replaces all previous tables and
    archives those of recipes that are no longer requested. An invalid request leaves the output unchanged.
    """
    unknown_recipes = [name for name in recipes if name not in RECIPES]
    if unknown_recipes:
        raise ValueError(
            f"Unknown recipes {unknown_recipes}; choose from {', '.join(RECIPES)}"
        )
    readings_df = filter_by_range(read_stored(spark, store_path), range_text, today)
    if not resolve_measure_columns(readings_df, measures) and recipes:
        raise ValueError("Recipes need at least one measure")

    table_stats = TableStats.of(readings_df)
    tables = {
        MEASURES: list_available_measures(readings_df, catalog),
        STATISTICS: describe(
            readings_df, percentiles=percentiles, census=table_stats
        ).filter("n > 0"),
    }
    tables |= {
        name: apply_recipe(name, readings_df, measures, settings, table_stats)
        for name in recipes
    }
    written_tables = replace_outputs(tables, output_folder)
    for name in RECIPES.keys() - written_tables.keys():
        archive_output(Folder(spark, output_folder), name)
    return written_tables
