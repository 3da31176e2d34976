"""Write results as plain Parquet tables or text files that any reader can open. A rerun replaces the previous output."""

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from wattfleet.folders import Folder

REPLACED_FOLDER = "_replaced"


def replace_output(
    rows: DataFrame,
    output_folder: str,
    name: str,
    file_format: str = "parquet",
    by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to ``<output_folder>/<name>``, optionally partitioned ``by`` a column, and read them back.

    Files are written to a staging folder that is renamed only once complete. Nothing is deleted: any previous output
    moves to the ``_replaced`` subfolder, which Spark's readers ignore.
    """
    folder = Folder(rows.sparkSession, output_folder)
    run_id = uuid.uuid4().hex
    rows.write.save(f"{folder.path}/_draft-{run_id}", file_format, partitionBy=by)
    archive_output(folder, name)
    folder.publish(f"_draft-{run_id}", name)
    return rows.sparkSession.read.load(
        f"{folder.path}/{name}", file_format, rows.schema
    )


def replace_outputs(
    tables: Mapping[str, DataFrame], output_folder: str
) -> dict[str, DataFrame]:
    """Run ``replace_output`` for several tables concurrently."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(rows.sparkSession)(replace_output),
                rows,
                output_folder,
                name,
            )
            for name, rows in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def archive_output(folder: Folder, name: str) -> None:
    """Move a previous run's output, if any, to the ``_replaced`` subfolder."""
    folder.move(name, f"{REPLACED_FOLDER}/{name}-{uuid.uuid4().hex}")
