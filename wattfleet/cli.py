"""Run the jobs from the command line or from a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattfleet.catalog import PHASES, Catalog, Measure
from wattfleet.jobs import (
    analysis,
    audit,
    daily_table,
    ingest,
    inspection,
    maintenance,
    reports,
    retention,
)
from wattfleet.operators import energy, quality, requests, statistics
from wattfleet.operators.histograms import Bins
from wattfleet.operators.recipes import RECIPES, Settings
from wattfleet.operators.resample import STATISTICS
from wattfleet.operators.selection import filter_by_meters, filter_by_range
from wattfleet.plans import all_queries
from wattfleet.readings import PHASE_POWER_COLUMNS
from wattfleet.session import build_session
from wattfleet.sources import exports
from wattfleet.sources.downloads import LogFolder
from wattfleet.sources.outputs import replace_output
from wattfleet.sources.store import READINGS_TABLE, Store
from wattfleet.standard import build_standard_catalog, build_standard_coils
from wattfleet.streaming import band, inventory, loggers, stateful
from wattfleet.streaming.feeds import read_feed
from wattfleet.streaming.ingest import start_log_ingestion

Command = Callable[[SparkSession, Catalog, argparse.Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 200

# Source table for each streaming job.
STREAM_SOURCE_TABLES = {
    "register-log": "register_blocks",
    "xml-log": "xml_polls",
    "throttle": "xml_polls",
    "alarms": "coil_frames",
    "inventory": "device_blocks",
    "band": "readings",
}

# Merge function applied during compaction to each table of partial aggregates.
MERGE_FUNCTIONS = {
    band.BAND_TABLE: band.merge_parts,
    inventory.INVENTORY_TABLE: inventory.latest_per_meter,
    daily_table.DAILY_ENERGY_TABLE: quality.merge_summaries,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wattfleet").setLevel(logging.INFO)
    spark = build_session()
    catalog = (
        Catalog.from_table(spark.read.parquet(options.catalog))
        if options.catalog
        else build_standard_catalog()
    )
    result_df = options.command(spark, catalog, options)
    if result_df is not None and options.save:
        result_df.write.parquet(options.save)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _ingest(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame | None:
    """Ingest log files that are not yet in the store's ledger."""
    if options.every:
        start_log_ingestion(
            spark, options.logs, options.store, catalog, every=options.every
        ).awaitTermination()
        return None
    already_stored_df, added = ingest.ingest_logs(
        spark, options.logs, options.store, catalog
    )
    return added.entries.selectExpr("'added' AS status", "*").union(
        already_stored_df.selectExpr("'already stored'", "*")
    )


def _convert(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> None:
    """Convert logs or a store to a store of 32-bit floats."""
    maintenance.convert(spark, options.source, options.store, catalog, options.append)


def _upsert(spark: SparkSession, catalog: Catalog, options: argparse.Namespace) -> None:
    """Upsert overlapping or corrected logs into a store."""
    maintenance.upsert_logs(
        Store(spark, options.store), LogFolder(spark, options.logs).read(), catalog
    )


def _dedupe(
    spark: SparkSession, _catalog: Catalog, options: argparse.Namespace
) -> None:
    """Deduplicate a store, keeping one reading per meter and second."""
    store = Store(spark, options.store)
    maintenance.deduplicate(store.read(), store)


def _compact(
    spark: SparkSession, _catalog: Catalog, options: argparse.Namespace
) -> None:
    """Compact a table into fewer files and list the directories the store no longer references."""
    store = Store(spark, options.store)
    maintenance.compact(
        store, options.table, options.days, MERGE_FUNCTIONS.get(options.table)
    )
    print(*store.unused_folders(), sep="\n")


def _audit(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    """Report whether each log file is safely stored, by file name."""
    return audit.audit_logs(spark, options.logs, options.store, catalog)


def _archive(
    spark: SparkSession, _catalog: Catalog, options: argparse.Namespace
) -> None:
    """Archive readings before a cutoff date as five-minute aggregates and list the directories no longer needed."""
    print(
        *retention.archive_old_readings(
            Store(spark, options.store), Store(spark, options.archive), options.cut_off
        ),
        sep="\n",
    )


def _profile(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    """Write the 15-minute energy profile."""
    profile_df = energy.compute_interval_profile(
        _read_selected_readings(spark, catalog, options)
    )
    return replace_output(profile_df, options.output, "interval_energy_profile")


def _inspect(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    """Write the time series, statistics and labelled report for one phase of one meter."""
    return inspection.inspect_meter(
        spark,
        options.store,
        options.meter,
        options.range,
        options.phase,
        options.output,
        catalog,
        options.today,
    )


def _analyze(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    """Write the measures, statistics and selected recipe tables for a time range of a store."""
    recipe_options = {
        field.name: getattr(options, field.name) for field in fields(Settings)
    }
    return analysis.analyze(
        spark,
        options.store,
        options.output,
        catalog,
        options.range,
        (
            [entry.measure for entry in catalog.resolve(options.measures)]
            if options.measures
            else PHASE_POWER_COLUMNS
        ),
        options.percentiles,
        options.recipes,
        Settings(
            **{
                name: value
                for name, value in recipe_options.items()
                if value not in (None, "")
            }
        ),
        options.today,
    )[analysis.STATISTICS]


def _reports(
    spark: SparkSession, _catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    """Write the data quality checks and the standard reports."""
    return reports.write_reports(spark, options.store, options.output, options.names)


def _export(spark: SparkSession, catalog: Catalog, options: argparse.Namespace) -> None:
    """Export readings as log files or as a labelled report."""
    readings_df = filter_by_range(
        _read_selected_readings(spark, catalog, options), options.range, options.today
    )
    measures = _get_selected_measures(
        catalog if options.measures else catalog.held_by(readings_df), options
    )
    if options.labelled:
        exports.write_report_files(
            exports.format_report_entries(readings_df, measures), options.output
        )
    else:
        log_format = exports.LogStyle.named(options.style)
        lines_df = exports.format_log_lines(readings_df, measures, log_format)
        exports.write_text_files(
            lines_df, options.output, log_format.suffix, log_format.header(measures)
        )


def _series(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    """Resample a dashboard preset or a comma-separated list of measures."""
    readings_df = _read_selected_readings(spark, catalog, options)
    selection = options.what
    if selection in requests.PRESETS:
        return requests.query_preset_series(
            readings_df,
            [selection],
            options.range or "yesterday",
            options.today,
            options.rule,
        )
    return requests.query_time_series(
        readings_df, selection, options.range, options.rule, options.today
    )


def _describe(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    """Compute per-meter summary statistics for one measure or all measures."""
    readings_df = filter_by_range(
        _read_selected_readings(spark, catalog, options), options.range, options.today
    )
    return statistics.describe_as_json(
        readings_df, options.measure, options.percentiles
    )


def _measures(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame | None:
    """List all catalog measures with their codes, or the measures logged by each meter in a store."""
    if options.source:
        return statistics.list_available_measures(
            _read_selected_readings(spark, catalog, options), catalog
        )
    for entry in catalog.measures:
        print(
            f"{entry.api_no:3}  {entry.code:15} {entry.csv_code:21} {entry.unit or '':4}  {entry.descr}"
        )
    return None


def _follow(spark: SparkSession, catalog: Catalog, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files in a landing directory."""
    columns = band.FEED_COLUMNS if options.job == "band" else ()
    stream_df = read_feed(
        spark,
        options.feed,
        STREAM_SOURCE_TABLES[options.job],
        columns,
        options.files_per_batch,
        options.bytes_per_batch,
    )
    output_dir = options.output
    trigger_interval = options.every
    api_numbers = [entry.api_no for entry in _get_selected_measures(catalog, options)]
    jobs = {
        "register-log": lambda: loggers.log_register_polls(
            stream_df, output_dir, catalog, api_numbers, options.style, trigger_interval
        ),
        "xml-log": lambda: loggers.log_xml_polls(
            stream_df, output_dir, catalog, api_numbers, options.style, trigger_interval
        ),
        "throttle": lambda: stateful.throttle(
            stream_df, output_dir, catalog.resolve(api_numbers), every=trigger_interval
        ),
        "alarms": lambda: stateful.notify_transitions(
            stream_df, output_dir, build_standard_coils(), trigger_interval
        ),
        "inventory": lambda: inventory.keep_inventory(
            stream_df, output_dir, trigger_interval
        ),
        "band": lambda: band.keep_band(stream_df, output_dir, every=trigger_interval),
    }
    jobs[options.job]().awaitTermination()


def _query(
    spark: SparkSession, _catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    """Run a predefined query on a data directory."""
    return all_queries()[options.name](spark, options.data_dir)


def _read_selected_readings(
    spark: SparkSession, catalog: Catalog, options: argparse.Namespace
) -> DataFrame:
    return filter_by_meters(
        maintenance.read_readings(spark, options.source, catalog), options.meters
    )


def _get_selected_measures(
    catalog: Catalog, options: argparse.Namespace
) -> list[Measure]:
    measures = [
        entry
        for entry in catalog.resolve(options.measures)
        if options.phase in (None, *entry.phases)
    ]
    if not measures:
        raise ValueError(f"None of the measures concerns phase {options.phase}")
    return measures


def _percent(text: str) -> float:
    return float(text) / 100


def _bins(text: str) -> Bins:
    low, high, count = text.split(",")
    return Bins(float(low), float(high), int(count))


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "logs": {"help": "a log file, a folder of logs, or a glob of either"},
        "source": {"help": "logs (.csv or a folder) or a store (.store or .parquet)"},
        "store": {"help": "the folder of a store"},
        "output": {"help": "the folder to write to"},
        "feed": {"help": "the folder where captures land"},
        "data_dir": {"help": "a folder of tables, each named <table>.parquet"},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "names": {
            "nargs": "*",
            "help": f"any of {', '.join(reports.REPORT_NAMES)} (default: all)",
        },
        "archive": {"help": "the folder of the store that keeps the summaries"},
        "cut_off": {
            "type": date.fromisoformat,
            "help": "the first day whose readings stay, such as 2024-03-01",
        },
        "meter": {"help": "a meter's serial"},
        "phase": {"choices": PHASES},
        "job": {"choices": list(STREAM_SOURCE_TABLES)},
        "what": {
            "nargs": "?",
            "default": "power",
            "help": f"{', '.join(requests.PRESETS)}, or such as P1,P2",
        },
        "--aggregate": {
            "choices": STATISTICS,
            "help": "of each bucket of the resampled series (default: mean)",
        },
        "--append": {
            "action": "store_true",
            "help": "keep the store's earlier readings",
        },
        "--bins": {
            "type": _bins,
            "help": "lower limit, upper limit and number of a histogram's bins: 1,1000,999",
        },
        "--bytes-per-batch": {
            "type": int,
            "help": "bound a micro-batch by its files' size, not by their number",
        },
        "--days": {"nargs": "+", "help": "such as 2024-03-05 (default: all)"},
        "--every": {"help": "keep running at this interval, such as '1 minute'"},
        "--files-per-batch": {
            "type": int,
            "default": 1000,
            "help": "most files in one micro-batch",
        },
        "--held-by": {"dest": "source", "help": "logs or a store"},
        "--labelled": {
            "action": "store_true",
            "help": "write labelled entries for people instead of log lines",
        },
        "--lags": {
            "nargs": "+",
            "type": int,
            "help": "pooled in the step histogram (default: 1 2 3 4)",
        },
        "--measure": {"default": "all"},
        "--measures": {
            "nargs": "+",
            "default": [],
            "help": "numbers, symbolic codes or CSV codes (default: all)",
        },
        "--meters": {"nargs": "+", "default": [], "help": "serials (default: all)"},
        "--noise-limit": {
            "type": float,
            "help": "smaller steps count as noise (default: 50)",
        },
        "--percentiles": {
            "nargs": "+",
            "type": _percent,
            "default": statistics.QUARTILES,
            "help": "such as 5 50 95",
        },
        "--phase": {"choices": PHASES, "help": "keep only the measures of this phase"},
        "--range": {
            "default": "",
            "help": "such as yesterday, today-3, 2024-02 or '2024-02-29 18:30,2024-03-04'",
        },
        "--recipes": {
            "nargs": "*",
            "choices": list(RECIPES),
            "default": list(RECIPES),
            "help": "default: all",
        },
        "--rule": {"default": "", "help": "such as 30s, 5min, 1H, 2D, W-MON or M"},
        "--segment": {
            "type": int,
            "help": "values in a segment of the spectrogram (default: 1024)",
        },
        "--spacing-s": {
            "type": float,
            "help": "seconds between readings, for the spectra (default: 5)",
        },
        "--span": {
            "type": float,
            "help": "of the exponentially weighted mean (default: 20)",
        },
        "--style": {"choices": list(exports.LOG_FORMATS), "default": "plain"},
        "--table": {"default": READINGS_TABLE},
        "--today": {
            "type": date.fromisoformat,
            "help": "the day that relative ranges count from",
        },
        "--window": {"type": int, "help": "readings in the rolling mean (default: 60)"},
    }
    commands: dict[Command, str] = {
        _ingest: "logs store --every",
        _convert: "source store --append",
        _upsert: "logs store",
        _dedupe: "store",
        _compact: "store --table --days",
        _audit: "logs store",
        _archive: "store archive cut_off",
        _reports: "store output names",
        _analyze: """store output --range --today --measures --percentiles --recipes
            --rule --aggregate --window --span --lags --bins --noise-limit --spacing-s --segment""",
        _profile: "source output --meters",
        _inspect: "store meter phase output --range --today",
        _export: "source output --meters --measures --phase --style --labelled --range --today",
        _series: "source what --meters --range --rule --today",
        _describe: "source --meters --measure --percentiles --range --today",
        _measures: "--held-by --meters",
        _follow: "job feed output --measures --phase --style --every --files-per-batch --bytes-per-batch",
        _query: "name data_dir",
    }
    parser = argparse.ArgumentParser(prog="wattfleet", description=__doc__)
    parser.add_argument(
        "--catalog",
        help="a Parquet table of measures, if not those of the standard meter",
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet table instead of showing its first rows",
    )
    subparsers = parser.add_subparsers(required=True)
    for command, argument_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.removeprefix("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in argument_names.split():
            subparser.add_argument(name, **argument_specs[name])
    return parser
