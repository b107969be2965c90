"""Parse CSV files whose columns come from per-file headers. ``lines`` holds the numbered lines of one kind of file."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.csv import field_value, split_raw_fields, record_error
from nearsay.functions.numbers import infer_narrowest_type
from nearsay.operators.frames import union_by_name, with_column_evaluated_once
from nearsay.operators.joins import lookup_join
from nearsay.scratch import materialize, store

# Every query plan carries the schema, so its width is capped. Exceeding this implies missing headers and is an error.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class WideLines:
    """CSV data lines, parsed once. Column ``names[i]`` is stored as the string column ``field_<i>`` of ``parsed``."""

    names: Sequence[str]
    parsed: DataFrame

    def records(self) -> DataFrame:
        """Return the well-formed records."""
        return self.parsed.filter("problem IS NULL")

    def bad_lines(self) -> DataFrame:
        """Return the malformed lines, with the error code in ``problem``."""
        return self.parsed.filter("problem IS NOT NULL").select(
            "line_id", "file_name", "line_no", "line", "problem"
        )

    def text(self, name: str) -> Column:
        """Return the string column ``name`` (case-sensitive); null where the field is empty or missing from the file."""
        return (
            F.col(f"field_{self.names.index(name)}")
            if name in self.names
            else F.lit(None).cast("string")
        )

    def infer_types(self) -> dict[str, str]:
        """Infer the narrowest type that fits all values of each column, in a single pass."""
        type_exprs = [infer_narrowest_type(self.text(name)) for name in self.names]
        return (
            dict(zip(self.names, self.records().agg(*type_exprs).first()))
            if type_exprs
            else {}
        )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the header ``line`` for each ``file_name``, with either its column ``names`` or its ``problem``.

    A header is valid if it is the file's only line 1 and its fields are unique and non-empty.
    """
    # Aggregating strings requires a sort, so limit the input to header lines and distinct file names.
    files = union_by_name(
        [
            lines.filter("line_no = 1").select("file_name", "line"),
            lines.select("file_name").distinct(),
        ]
    )
    first_lines = files.groupBy("file_name").agg(
        F.count("line").alias("n"), F.max("line").alias("line")
    )
    names = F.transform(split_raw_fields(F.col("line")), field_value)
    error = (
        F.when(F.col("n") == 0, "no_header")
        .when(F.col("n") > 1, "several_headers")
        .when(record_error(F.col("line"), F.size(names)).isNotNull(), "bad_quoting")
        .when(F.exists(names, F.isnull), "empty_name")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_name")
    )
    valid_names = F.when(error.isNull(), names)
    return materialize(
        first_lines.select(
            "file_name", "line", valid_names.alias("names"), error.alias("problem")
        )
    )


def find_header_anomalies(headers: DataFrame) -> DataFrame:
    """Return the invalid headers from :func:`parse_file_headers`, plus unexpected ones flagged as ``differs``.

    The expected header is strictly the most common by file count, so file size and order do not affect the result.
    """
    top_headers = (
        headers.filter("problem IS NULL")
        .groupBy("names")
        .count()
        .orderBy(F.desc("count"))
        .take(2)
    )
    has_unique_mode = len(top_headers) == len({row["count"] for row in top_headers}) > 0
    expected_names = F.lit(top_headers[0].names if has_unique_mode else []).cast(
        "array<string>"
    )
    return headers.filter(~F.col("names").eqNullSafe(expected_names)).fillna(
        {"problem": "differs"}
    )


def parse_wide(
    lines: DataFrame, headers: DataFrame, max_columns: int = MAX_COLUMNS
) -> WideLines:
    """Parse each line using its file's header from :func:`parse_file_headers`, and union files by exact column name.

    A well-formed line has as many fields as its header. All lines in a file without a valid header are malformed.
    """
    names = _collect_column_names(headers, max_columns)
    positions = F.transform(
        F.lit(names).cast("array<string>"),
        lambda name: F.array_position("names", name) - 1,
    )
    layouts = headers.filter("names IS NOT NULL").select(
        "file_name",
        F.size("names").alias("width"),
        positions.cast("array<int>").alias("positions"),
    )
    data_lines = lookup_join(
        lines.filter("line_no > 1"), layouts, ["file_name"], "left"
    )
    error = F.when(F.isnull("width"), "unusable_header").otherwise(
        record_error(F.col("line"), F.col("width"))
    )
    split_df = with_column_evaluated_once(
        with_column_evaluated_once(data_lines, "problem", error),
        "raw",
        split_raw_fields(F.col("line")),
    )
    fields = [
        field_value(F.get("raw", F.col("positions")[i])).alias(f"field_{i}")
        for i in range(len(names))
    ]
    bad_line = F.when(F.isnotnull("problem"), F.col("line")).alias("line")
    return WideLines(
        names,
        store(
            split_df.select(
                "line_id", "file_name", "line_no", bad_line, "problem", *fields
            )
        ),
    )


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add the first available numeric suffix to duplicate names, compared case-insensitively as in Spark."""
    reserved = {name.casefold() for name in names}
    seen = set()
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in seen or (
            suffix > 1 and candidate.casefold() in reserved
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.casefold())
        unique_names.append(candidate)
    return unique_names


def _collect_column_names(headers: DataFrame, max_columns: int) -> list[str]:
    """Collect the distinct column names, ordered by their earliest position in any header."""
    min_positions = (
        headers.selectExpr("posexplode(names) AS (position, name)")
        .groupBy("name")
        .min("position")
    )
    rows = min_positions.orderBy("min(position)", "name").take(max_columns + 1)
    if len(rows) > max_columns:
        raise ValueError(
            f"the headers name more than {max_columns} columns; does every file begin with one?"
        )
    return [row.name for row in rows]
