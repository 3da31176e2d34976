"""Format readings as machine-readable log lines or human-readable report entries, and write them to text files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattfleet.catalog import Measure, column_names
from wattfleet.folders import Folder, resolve_arrow_filesystem
from wattfleet.functions.sql import array, literal
from wattfleet.functions.times import DAY_EXPR, format_timestamp
from wattfleet.functions.values import format_three_decimals
from wattfleet.readings import add_missing_measures
from wattfleet.scaling.series import PartitionedSeries
from wattfleet.sources.downloads import LOG_SUFFIX


@dataclass(frozen=True)
class LogStyle:
    """The layout of a log file."""

    suffix: str
    separator: str
    time_heading: str
    time_layout: str
    measure_heading: str

    @staticmethod
    def named(name: str) -> LogStyle:
        if name not in LOG_FORMATS:
            raise ValueError(
                f"Unknown log style {name!r}; choose from {', '.join(LOG_FORMATS)}"
            )
        return LOG_FORMATS[name]

    def header(self, measures: Sequence[Measure]) -> str:
        return self.separator.join(
            [
                self.time_heading,
                *(getattr(measure, self.measure_heading) for measure in measures),
            ]
        )

    def line(self, values_expr: str) -> str:
        """Build SQL that formats ``ts`` and an array of values as a log line. Null values become empty fields."""
        fields_expr = f"array_join(transform({values_expr}, value -> {format_three_decimals('value')}), '{self.separator}', '')"
        return f"concat({format_timestamp('ts', self.time_layout)}, '{self.separator}', {fields_expr})"


LOG_FORMATS = {
    "csv": LogStyle(".csv", ";", "Date;Time", "$3/$2/$1;$4", "csv_code"),
    "plain": LogStyle(".log", " ", "Date&Time", "$1-$2-$3T$4", "code"),
}


def format_log_lines(
    readings: DataFrame, measures: Sequence[Measure], log_format: LogStyle
) -> DataFrame:
    """Format each reading as a log ``line``."""
    line_expr = log_format.line(_values_array_expr(measures))
    return add_missing_measures(readings, measures).selectExpr(
        "seq", "meter_id", "ts", f"{line_expr} AS line"
    )


def entry_labels_expr(measures: Sequence[Measure]) -> str:
    """Build SQL for an array with one label struct per measure, for use with ``labelled``."""
    return literal(
        {
            "before": f"{measure.code} ({measure.descr}):\n",
            "after": f" {measure.unit}" if measure.unit else "",
            "without_value": f"{measure.code} ({measure.descr}) - unit: {measure.unit}",
        }
        for measure in measures
    )


def labelled(value_expr: str, label_expr: str) -> str:
    """Build SQL for a report entry: the measure's label, followed by its value and unit when present."""
    return f"coalesce(concat({label_expr}.before, {format_three_decimals(value_expr)}, {label_expr}.after), {label_expr}.without_value)"


def format_report_entries(
    readings: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Format each reading as an ``entries`` array with one labelled string per measure."""
    entries_expr = f"zip_with({_values_array_expr(measures)}, {entry_labels_expr(measures)}, (value, label) -> {labelled('value', 'label')})"
    return add_missing_measures(readings, measures).selectExpr(
        "seq", "meter_id", "ts", f"{entries_expr} AS entries"
    )


def write_report_files(entries: DataFrame, folder: str) -> None:
    """Write the output of ``format_report_entries`` to text files, starting each entry on a new line."""
    write_text_files(
        entries.selectExpr(
            "seq", "meter_id", "ts", r"array_join(entries, '\n') AS line"
        ),
        folder,
        ".txt",
    )


def write_text_files(
    lines: DataFrame,
    folder: str,
    suffix: str,
    header: str | None = None,
    lines_per_file: int = 250_000,
) -> None:
    """Write the ``line`` column in timestamp order to UTF-8 files, in a folder that must not exist yet.

    There is one file per meter and day, rolling over every ``lines_per_file`` lines, so the output is deterministic.
    Files are named ``<meter>_<first time>.<first seq><suffix>``, with slashes escaped as ``%2F``. The log reader
    parses the meter ID from the file name, so a ``.csv`` export fails on IDs that would not round-trip.

    Spark's text writer does not support custom file names, so tasks write the files directly. They write to a hidden
    staging folder that is renamed only once all files are complete.
    """
    parent_path, _, name = Folder(lines.sparkSession, folder).path.rpartition("/")
    parent = Folder(lines.sparkSession, parent_path)
    staging_name = f"_draft-{uuid.uuid4().hex}"
    if parent.exists(name):
        raise FileExistsError(f"{folder} exists already")

    meter_expr = "replace(meter_id, '/', '%2F')"
    if suffix.lower() == LOG_SUFFIX:
        error_expr = (
            "raise_error(concat('A log name cannot carry the meter id ', meter_id))"
        )
        meter_expr = f"IF(meter_id RLIKE '[_/]', {error_expr}, meter_id)"
    file_name_expr = f"concat({meter_expr}, '_', translate(CAST(ts AS STRING), ' :', '_-'), '.', seq, {literal(suffix)})"
    file_window = "PARTITION BY meter_id, day, _part ORDER BY ts, seq"
    numbered_lines = _assign_file_parts(lines, lines_per_file).selectExpr(
        "*", f"row_number() OVER ({file_window}) AS _place"
    )
    parent.create(staging_name)
    write_partition = partial(
        _write_files, f"{parent.path_for_tasks}/{staging_name}", header
    )
    with_file_starts = numbered_lines.selectExpr(
        f"IF(_place = 1, {file_name_expr}, NULL) AS opens_file", "line"
    )
    with_file_starts.mapInArrow(write_partition, "file_name STRING").count()
    parent.publish(staging_name, name)


def _assign_file_parts(lines: DataFrame, lines_per_file: int) -> DataFrame:
    """Add ``day`` and the file index ``_part`` within that day. Lines are numbered only if a day needs multiple files."""
    with_day = lines.selectExpr("seq", "meter_id", "ts", "line", f"{DAY_EXPR} AS day")
    if (
        with_day.groupBy("meter_id", "day")
        .count()
        .filter(f"count > {lines_per_file}")
        .isEmpty()
    ):
        return with_day.selectExpr("*", "0 AS _part")
    numbered_lines = PartitionedSeries.split(with_day, ["meter_id", "day"]).numbered(
        "_number"
    )
    return numbered_lines.selectExpr(
        *with_day.columns, f"_number DIV {lines_per_file} AS _part"
    )


def _values_array_expr(measures: Sequence[Measure]) -> str:
    return f"CAST({array(column_names(measures))} AS ARRAY<DOUBLE>)"


def _write_files(
    folder: str, header: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's lines. Task retries are idempotent: each attempt writes the same bytes to the same paths."""
    filesystem, base_path = resolve_arrow_filesystem(folder)
    for file_name, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.part"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for text in chain([header] if header else [], map(itemgetter(1), chunks)):
                stream.write(f"{text}\n".encode())
        filesystem.move(temp_path, f"{base_path}/{file_name}")
        yield pa.record_batch({"file_name": [file_name]})


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Split each batch at file boundaries and yield ``(file_name, text)`` with each chunk's lines joined by newlines."""
    file_name = None
    for batch in batches:
        chunk_starts = sorted(
            {0, *pc.indices_nonzero(batch["opens_file"].is_valid()).to_pylist()}
        )
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([*chunk_starts, batch.num_rows], batch["line"]),
            "\n",
        )
        for start, chunk in zip(chunk_starts, chunks, strict=True):
            file_name = batch["opens_file"][start].as_py() or file_name
            yield file_name, chunk.as_py()
