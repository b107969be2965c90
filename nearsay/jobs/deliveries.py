"""Ingestion jobs for review and book CSV deliveries. Inputs named ``*lines`` are DataFrames of numbered lines."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.operators import records
from nearsay.operators.frames import columns_except, union_by_name, union_with_source
from nearsay.operators.upsert import upsert
from nearsay.sources.csv_files import (
    BOOKS_LAYOUT,
    LAYOUTS,
    REVIEWS_LAYOUT,
    CsvLayout,
    find_malformed_records,
    drop_header_lines,
    odd_headers,
    parse_books,
    parse_records,
    parse_reviews,
    read_numbered_lines,
    with_file_headers,
)
from nearsay.sources.sinks import BadLinesError, quarantine, write_result
from nearsay.sources.tables import SCHEMAS
from nearsay.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)


def read_delivery(
    spark: SparkSession, path: str, layout: CsvLayout, output: str, strict: bool = False
) -> DataFrame:
    """Read CSV files as numbered lines, each to be parsed using its own file's header.

    Files whose header does not match the layout are reported in a new directory under ``odd_headers``. A missing
    field is null for that file only, or raises ``BadLinesError`` in ``strict`` mode.
    """
    lines = read_numbered_lines(spark, path)
    report_path = f"{output}/odd_headers/{uuid.uuid4().hex}"
    headers = write_result(odd_headers(lines, layout), report_path)
    n_mismatched, n_incomplete = headers.selectExpr(
        "count(*)", "count_if(size(lacks) > 0)"
    ).first()
    if not n_mismatched:
        return lines
    message = f"{n_mismatched} files with another header, {n_incomplete} of them lacking fields, are listed in {report_path}"
    if strict and n_incomplete:
        raise BadLinesError(message)
    _log.warning(message)
    return with_file_headers(lines, headers)


def quarantine_malformed_records(
    lines: DataFrame,
    output: str,
    layout: CsvLayout,
    multiline: bool,
    strict: bool = False,
) -> DataFrame:
    """Write malformed records to ``quarantine`` and return the candidate records, excluding headers."""
    candidates = drop_header_lines(lines)
    rejected = []
    if multiline:
        candidates, *rejected = records.join_lines(
            candidates, F.size(layout.names(lines))
        )
    quarantine(
        union_by_name([find_malformed_records(candidates, layout), *rejected]),
        f"{output}/quarantine",
        strict,
    )
    return candidates


def load_reviews(
    lines: DataFrame,
    output: str,
    layout: CsvLayout = REVIEWS_LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Load single-line reviews into the typed ``reviews`` table, and write malformed lines to ``quarantine``."""
    reviews = parse_reviews(
        quarantine_malformed_records(
            lines, output, layout, multiline=False, strict=strict
        ),
        layout,
    )
    return write_result(
        reviews.select("line_id", *columns_except(reviews, *lines.columns)),
        f"{output}/reviews",
    )


def load_multiline_reviews(
    lines: DataFrame,
    output: str,
    layout: CsvLayout = REVIEWS_LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Load reviews whose quoted text may span lines into ``reviews``, with every field as a string.

    Unterminated or malformed records are written to ``quarantine``.
    """
    raw_records = quarantine_malformed_records(
        lines, output, layout, multiline=True, strict=strict
    )
    return write_result(
        parse_records(raw_records, layout, keep_others=True), f"{output}/reviews"
    )


def validate_files(
    review_lines: DataFrame, book_lines: DataFrame, output: str
) -> DataFrame:
    """Write each file's header check and valid/malformed line counts to ``files``, and malformed lines to ``bad_lines``."""
    lines_by_kind = {"reviews": review_lines, "books": book_lines}
    malformed = {
        kind: find_malformed_records(drop_header_lines(lines), LAYOUTS[kind])
        for kind, lines in lines_by_kind.items()
    }
    write_result(union_with_source("kind", malformed), f"{output}/bad_lines")
    summaries = {
        kind: records.summarize_files(lines, LAYOUTS[kind])
        for kind, lines in lines_by_kind.items()
    }
    return write_result(union_with_source("kind", summaries), f"{output}/files")


def infer_column_types(
    review_lines: DataFrame, book_lines: DataFrame, output: str
) -> DataFrame:
    """Infer the type of each review and book column from all of its values, and write the result to ``columns``."""
    lines_by_kind = {"reviews": review_lines, "books": book_lines}
    types = {
        kind: records.column_types(drop_header_lines(lines), LAYOUTS[kind])
        for kind, lines in lines_by_kind.items()
    }
    return write_result(union_with_source("kind", types), f"{output}/columns")


def merge_books(
    lines: DataFrame,
    output: str,
    initial_books: DataFrame | None = None,
    layout: CsvLayout = BOOKS_LAYOUT,
) -> DataFrame:
    """Upsert books by title into the ``books`` table, optionally initialised from ``initial_books``.

    The last line for each title takes precedence. Readers see the previous version until the merge completes.
    Each run writes its malformed lines to a separate directory under ``quarantine``.
    """
    quarantine(
        find_malformed_records(drop_header_lines(lines), layout),
        f"{output}/quarantine/{uuid.uuid4().hex}",
    )
    books = VersionedTable(
        lines.sparkSession,
        f"{output}/books",
        f"{SCHEMAS['book_details']}, change string",
    )
    if initial_books is not None and not len(books):
        books.replace(initial_books.withColumn("change", F.lit("kept")))
    books.replace(
        upsert(
            books.read().drop("change"), parse_books(lines, layout), "title", "line_id"
        )
    )
    return books.read()
