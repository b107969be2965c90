"""Read and parse review and book CSV files with header rows.

Jobs that track every input line use DataFrames with ``file_name``, ``line_no`` (1-based, including the header),
``line_id`` (1-based across all files in the batch) and the raw ``line``. Fields are resolved by position
unless ``own_header`` provides a file-specific header.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.functions.csv import field_value, split_raw_fields, record_error
from nearsay.functions.numbers import parse_double, parse_integer
from nearsay.operators.frames import columns_except, with_column_evaluated_once
from nearsay.operators.joins import lookup_join
from nearsay.scratch import materialize

OWN_HEADER = "own_header"

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class CsvLayout:
    """The expected CSV ``header`` and a ``columns`` mapping from selected fields to output column names."""

    header: Sequence[str]
    columns: Mapping[str, str]

    def names(self, lines: DataFrame) -> Column:
        """Return the field names of each line's source file."""
        expected_names = F.lit(list(self.header))
        return (
            F.coalesce(f"{OWN_HEADER}.names", expected_names)
            if OWN_HEADER in lines.columns
            else expected_names
        )

    def position(self, lines: DataFrame, field_name: str) -> int | Column:
        """Return the index of ``field_name`` in each line's source file, or -1 if it is missing."""
        expected_index = self.header.index(field_name)
        actual_index = F.col(f"{OWN_HEADER}.positions")[expected_index]
        return (
            F.coalesce(actual_index, F.lit(expected_index))
            if OWN_HEADER in lines.columns
            else expected_index
        )

    def problem(self, lines: DataFrame) -> Column:
        """Return the parse error for each ``line``, or null if it is a well-formed record for its file."""
        default_layout_error = record_error(F.col("line"), len(self.header))
        if OWN_HEADER not in lines.columns:
            return default_layout_error
        return F.when(F.isnull(OWN_HEADER), default_layout_error).otherwise(
            record_error(F.col("line"), F.size(self.names(lines)))
        )


# Header fields of the two exports, in file order, mapped to output column names.
_REVIEW_COLUMNS = {
    "Title": "title",
    "Price": "price",
    "User_id": "user_id",
    "review/score": "score",
    "review/time": "review_time",
    "review/text": "text",
}
_BOOK_COLUMNS = {
    "Title": "title",
    "authors": "authors",
    "publishedDate": "published",
    "categories": "categories",
}

REVIEWS_LAYOUT = CsvLayout(tuple(_REVIEW_COLUMNS), _REVIEW_COLUMNS)
BOOKS_LAYOUT = CsvLayout(tuple(_BOOK_COLUMNS), _BOOK_COLUMNS)
LAYOUTS = {"reviews": REVIEWS_LAYOUT, "books": BOOKS_LAYOUT}


def read_table_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read a CSV with a header and doubled-quote escaping. Without a ``schema``, an extra pass infers the types."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        inferSchema=schema is None,
        multiLine=multiline,
    )


def read_raw_csv(
    spark: SparkSession, path: str, escape: str = '"', multiline: bool = False
) -> DataFrame:
    """Read a CSV with a header, keeping all columns as strings."""
    return spark.read.csv(path, header=True, escape=escape, multiLine=multiline)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a DataFrame of numbered lines. Large files are still read in parallel splits.

    Offsets are computed from per-split line counts, so only those counts need a global sort.
    """
    split_keys = ["file_name", "split_start"]
    lines = (
        _with_fixed_splits(spark)
        .read.text(path)
        .selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS tick",
            "value AS line",
        )
    )
    # The scan keeps its own configuration, while downstream operations run in the caller's session.
    lines = spark.createDataFrame([], lines.schema).limit(0).union(lines)
    split_counts = lines.groupBy(*split_keys).agg(
        F.expr("count(*) AS n"), F.expr("max(tick) AS last_tick")
    )
    offsets = split_counts.selectExpr(
        *split_keys,
        "sum(n) OVER (ORDER BY file_name, split_start) - last_tick AS in_delivery",
        "sum(n) OVER (PARTITION BY file_name ORDER BY split_start) - last_tick AS in_file",
    )
    return lookup_join(lines, materialize(offsets), split_keys).selectExpr(
        "tick + in_delivery AS line_id",
        "file_name",
        "tick + in_file AS line_no",
        "line",
    )


def odd_headers(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return files whose header differs from ``layout``, with their field mapping and missing fields (``lacks``).

    Fields are matched by name. If the field count matches and all recognized fields are in their expected
    positions, the rest are treated as renamed. If none is recognized, or the header is malformed, the file
    is read by position.
    """
    line = F.col("line")
    expected_positions = list(range(len(layout.header)))
    names = F.transform(split_raw_fields(line), field_value)
    actual_positions = F.array(
        *(F.array_position(names, name).cast("int") - 1 for name in layout.header)
    )
    positions_match = F.forall(
        F.zip_with(
            actual_positions, F.lit(expected_positions), lambda a, b: (a < 0) | (a == b)
        ),
        lambda x: x,
    )
    is_positional = positions_match & (
        (F.size(names) == len(expected_positions)) | (F.array_max(actual_positions) < 0)
    )
    is_well_formed = record_error(line, F.size(names)).isNull()
    file_header = F.when(
        is_well_formed & ~is_positional,
        F.struct(names.alias("names"), actual_positions.alias("positions")),
    )
    missing_fields = F.filter(
        F.lit(list(layout.header)),
        lambda _, index: F.col(f"{OWN_HEADER}.positions")[index] < 0,
    )
    mismatched_headers = lines.filter(
        (F.col("line_no") == 1) & (line != ",".join(layout.header))
    )
    return mismatched_headers.select(
        "file_name", "line", file_header.alias(OWN_HEADER)
    ).withColumn("lacks", missing_fields)


def with_file_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join each line to its file's header mapping from :func:`odd_headers`."""
    return lookup_join(
        lines, headers.select("file_name", OWN_HEADER), ["file_name"], "left"
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter("line_no > 1")


def find_malformed_records(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return rows whose ``line`` is malformed, with the parse error in ``problem``."""
    return (
        records.withColumn("problem", layout.problem(records))
        .filter("problem IS NOT NULL")
        .drop(OWN_HEADER)
    )


def parse_records(
    records: DataFrame, layout: CsvLayout, keep_others: bool = False
) -> DataFrame:
    """Parse each well-formed ``line`` into string columns. Fields missing from the header are null.

    With ``keep_others`` and an ``own_header`` column, ``other_fields`` holds the names and values of unmapped fields.
    """
    valid_records = with_column_evaluated_once(
        records.filter(layout.problem(records).isNull()),
        "_raw",
        split_raw_fields(F.col("line")),
    )
    parsed_columns = [
        field_value(F.get("_raw", layout.position(records, field_name))).alias(
            column_name
        )
        for field_name, column_name in layout.columns.items()
    ]
    if keep_others and OWN_HEADER in records.columns:
        fields = F.arrays_zip(
            layout.names(records).alias("name"),
            F.transform("_raw", field_value).alias("value"),
        )
        parsed_columns.append(
            F.filter(fields, lambda field: ~field["name"].isin(*layout.columns)).alias(
                "other_fields"
            )
        )
    return valid_records.select(
        *columns_except(records, "line", OWN_HEADER), *parsed_columns
    )


def parse_reviews(lines: DataFrame, layout: CsvLayout = REVIEWS_LAYOUT) -> DataFrame:
    """Parse well-formed lines into typed review records. Unparseable numbers become null."""
    numeric_columns = {
        "price": parse_double(F.col("price")),
        "score": parse_double(F.col("score")),
        "review_time": parse_integer(
            F.col("review_time"), "bigint", r"\A[+-]?[0-9]{1,18}\z"
        ),
    }
    return parse_records(
        drop_header_lines(lines), layout, keep_others=True
    ).withColumns(numeric_columns)


def parse_books(lines: DataFrame, layout: CsvLayout = BOOKS_LAYOUT) -> DataFrame:
    """Parse well-formed lines into book records."""
    return parse_records(drop_header_lines(lines), layout)


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with deterministic file splits. By default, splits depend on the number of executors."""
    scan_session = spark.newSession()
    inherited_conf = scan_session.conf.getAll
    for key, value in (
        {_MIN_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        | spark.conf.getAll
    ).items():
        if inherited_conf.get(key) != value:
            scan_session.conf.set(key, value)
    return scan_session
