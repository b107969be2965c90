"""Distributed writers that never delete or overwrite files. See ``versioned`` for mutable tables."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearsay.sources.folders import Folder

# Options for a lossless round trip in each format. Multiline CSV is not splittable
# on read, so the number of records per file is capped.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "500000",
    },
}

_REPLACEABLE_MARKER = "_replaceable"

_log = logging.getLogger(__name__)


class BadLinesError(ValueError):
    """Raised when a job in strict mode encounters malformed lines."""


def read_result(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the output of :func:`write_result`."""
    return spark.read.load(paths, file_format, schema, **FORMAT_OPTIONS[file_format])


def write_result(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to the new directory ``path`` and return a DataFrame backed by the written files."""
    df.write.save(
        path,
        file_format,
        partitionBy=list(partition_by) or None,
        **FORMAT_OPTIONS[file_format],
    )
    stored_df = read_result(df.sparkSession, path, df.schema, file_format)
    return stored_df.select(*df.columns) if partition_by else stored_df


def replace_result(
    df: DataFrame, output: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Replace the unversioned directory ``<output>/<name>`` with ``df`` and return the stored table.

    Data is staged first, so a failed write leaves the target unchanged. Previous output is archived under
    ``<output>/_superseded``. Raises ``FileExistsError`` if the target was not written by this function.
    """
    folder = Folder(df.sparkSession, output)
    archive_path = f"_superseded/{name}-{uuid.uuid4().hex}"
    if folder.count(name) and not folder.count(f"{name}/{_REPLACEABLE_MARKER}"):
        raise FileExistsError(
            f"{output}/{name} exists, and is not an earlier result of this job"
        )
    write_result(df, f"{output}/{archive_path}-new", file_format)
    folder.touch(f"{archive_path}-new/{_REPLACEABLE_MARKER}")
    if folder.count(name):
        folder.rename(name, archive_path)
    folder.rename(f"{archive_path}-new", name)
    return read_result(df.sparkSession, f"{output}/{name}", df.schema, file_format)


def quarantine(
    bad_lines: DataFrame,
    path: str,
    strict: bool = False,
    what: str = "unreadable lines",
) -> None:
    """Write malformed lines to ``path``. If there are any, raise in ``strict`` mode or log a warning otherwise."""
    if count := write_result(bad_lines, path).count():
        message = f"{count} {what} are listed in {path}"
        if strict:
            raise BadLinesError(message)
        _log.warning(message)


def publish_reports(
    reports: Mapping[str, DataFrame], output: str, sort_column: str | None = None
) -> dict[str, DataFrame]:
    """Write each report to ``<output>/<name>`` and return the stored tables.

    Also prints a preview of each report, in descending order of ``sort_column`` if given.
    """
    stored_reports = {
        name: write_result(report, f"{output}/{name}")
        for name, report in reports.items()
    }
    preview(
        {
            name: df.orderBy(F.desc(sort_column)) if sort_column else df
            for name, df in stored_reports.items()
        }
    )
    return stored_reports


def preview(tables: Mapping[str, DataFrame], num_rows: int = 20) -> None:
    """Print the name and first ``num_rows`` rows of each table."""
    for name, df in tables.items():
        print(name)
        df.show(num_rows, truncate=60)
