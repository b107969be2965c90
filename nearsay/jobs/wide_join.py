"""Join reviews with books from CSV files with any number of columns, preserving every column."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.numbers import parse_double, parse_as_type
from nearsay.operators.frames import union_with_source
from nearsay.operators.reviews import HIGH_SCORE, join_books, filter_reviews
from nearsay.sources.sinks import quarantine, write_result
from nearsay.sources.wide_csv import (
    WideLines,
    deduplicate_column_names,
    parse_file_headers,
    parse_wide,
    find_header_anomalies,
)

_LINE_IDS = {"reviews": "review_line_id", "books": "book_line_id"}

# Value columns of the long-format table, with their types.
_VALUE_COLUMN_TYPES = {
    "int_value": "bigint",
    "double_value": "double",
    "text_value": "string",
}
_VALUE_COLUMN_BY_TYPE = {
    "int": "int_value",
    "bigint": "int_value",
    "double": "double_value",
    "string": "text_value",
}


class CsvColumn(NamedTuple):
    """Metadata for a column in the review or book files."""

    kind: str
    column_name: str
    inferred_type: str


class WideJoin(NamedTuple):
    """Join result whose ``table`` holds both line ids followed by the CSV ``columns``, in order."""

    table: DataFrame
    columns: list[CsvColumn]

    def cells(self) -> DataFrame:
        """Unpivot to one row per review-book pair and column, with a fixed schema regardless of the input files."""
        id_columns = list(_LINE_IDS.values())
        aliases = [f"value_{index}" for index in range(len(self.columns))]
        cell_schema = ", ".join(
            map(
                " ".join,
                (
                    dict.fromkeys(CsvColumn._fields, "string") | _VALUE_COLUMN_TYPES
                ).items(),
            )
        )
        cells = [
            F.struct(
                *(
                    F.lit(value).alias(field)
                    for field, value in column._asdict().items()
                ),
                *(
                    (
                        F.col(alias)
                        if name == _VALUE_COLUMN_BY_TYPE[column.inferred_type]
                        else F.lit(None)
                    )
                    .cast(data_type)
                    .alias(name)
                    for name, data_type in _VALUE_COLUMN_TYPES.items()
                ),
            )
            for column, alias in zip(self.columns, aliases)
        ]
        return self.table.toDF(*id_columns, *aliases).select(
            *id_columns, F.inline(F.array(cells).cast(f"array<struct<{cell_schema}>>"))
        )


def join_all_columns(
    review_lines: DataFrame,
    book_lines: DataFrame,
    output: str,
    min_score: float = HIGH_SCORE,
    strict: bool = False,
) -> WideJoin:
    """Join each high-scoring review to every book with an identical ``Title`` and write all columns to ``joined``.

    Columns keep their header names, with a numeric suffix on case-insensitive duplicates; the ``columns``
    table lists them all. Types are inferred from all well-formed lines, including unmatched ones. Files with
    invalid or mismatched headers are listed in ``odd_headers``, and malformed lines in ``bad_lines``.
    """
    files = _read_files({"reviews": review_lines, "books": book_lines}, output, strict)
    columns = [
        CsvColumn(kind, name, inferred_type)
        for kind, lines in files.items()
        for name, inferred_type in lines.infer_types().items()
        if (kind, name) != ("books", "Title")
    ]
    columns_by_alias = {
        f"value_{index}": column for index, column in enumerate(columns)
    }
    reviews, books = (
        _select_typed_records(kind, lines, columns_by_alias)
        for kind, lines in files.items()
    )
    joined = join_books(
        filter_reviews(reviews, min_score).drop("score", "text", "text_len"), books
    )

    id_columns = list(_LINE_IDS.values())
    names = deduplicate_column_names(
        [*id_columns, *(column.column_name for column in columns)]
    )
    write_result(
        joined.sparkSession.createDataFrame(
            _build_column_metadata(columns, names[len(id_columns) :])
        ),
        f"{output}/columns",
    )
    return WideJoin(
        write_result(
            joined.select(*id_columns, *columns_by_alias).toDF(*names),
            f"{output}/joined",
        ),
        columns,
    )


def _read_files(
    lines: dict[str, DataFrame], output: str, strict: bool
) -> dict[str, WideLines]:
    headers = {kind: parse_file_headers(lines[kind]) for kind in lines}
    header_anomalies = union_with_source(
        "kind", {kind: find_header_anomalies(headers[kind]) for kind in lines}
    )
    quarantine(
        header_anomalies,
        f"{output}/odd_headers",
        what="files with an unusable or unusual header",
    )
    files = {kind: parse_wide(lines[kind], headers[kind]) for kind in lines}
    quarantine(
        union_with_source("kind", {kind: files[kind].bad_lines() for kind in files}),
        f"{output}/bad_lines",
        strict,
    )
    return files


def _build_column_metadata(columns: list[CsvColumn], names: list[str]) -> pa.Table:
    schema = pa.schema(
        [(field, pa.string()) for field in (*CsvColumn._fields, "stored_as")]
    )
    rows = [
        column._asdict() | {"stored_as": name} for column, name in zip(columns, names)
    ]
    return pa.Table.from_pylist(rows, schema)


def _select_typed_records(
    kind: str, lines: WideLines, columns_by_alias: dict[str, CsvColumn]
) -> DataFrame:
    """Select the typed columns of ``kind`` plus its line id, join key and filter columns. Titles match as strings."""
    base_columns = [
        F.col("line_id").alias(_LINE_IDS[kind]),
        lines.text("Title").alias("title"),
    ]
    if kind == "reviews":
        base_columns += [
            parse_double(lines.text("review/score")).alias("score"),
            lines.text("review/text").alias("text"),
        ]
    typed_columns = [
        parse_as_type(lines.text(column.column_name), column.inferred_type).alias(alias)
        for alias, column in columns_by_alias.items()
        if column.kind == kind
    ]
    return lines.records().select(*base_columns, *typed_columns)
