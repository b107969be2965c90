"""Operators on DataFrames of numbered CSV lines: multiline record assembly and file profiling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearsay.functions import csv
from nearsay.functions.numbers import infer_narrowest_type
from nearsay.operators.frames import columns_except
from nearsay.operators.joins import lookup_join
from nearsay.scratch import materialize
from nearsay.sources.csv_files import CsvLayout

# Number of consecutive lines of a file in each window partition.
CHUNK_LINES = 16_384

# A multiline record is concatenated into a single value, and Spark cannot hold one much larger than this.
_MAX_RECORD_BYTES = 1 << 30

_LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]


def join_lines(
    lines: DataFrame, num_fields: int | Column, chunk_lines: int = CHUNK_LINES
) -> tuple[DataFrame, DataFrame]:
    """Concatenate each file's lines into records. A record ends on the line where its quote count becomes even.

    Returns the records and the rejected lines. Records have the columns of their first line plus ``n_lines``.
    Lines are rejected, with a ``problem``, if their record is unterminated or cannot be well-formed with
    ``num_fields`` fields. They are never concatenated, since one stray quote may consume the rest of a file.
    A potentially valid record that is too large for a single value fails the job with its file and line number.
    """
    with_spans = materialize(_with_span_id(lines, chunk_lines))
    multiline = with_spans.filter("span IS NOT NULL")
    span_key = ["file_name", "span"]
    validated = lookup_join(
        multiline,
        multiline.groupBy(*span_key).agg(_span_error(num_fields).alias("problem")),
        span_key,
    )

    assembled = (
        validated.filter("problem IS NULL")
        .groupBy(*span_key)
        .agg(
            *(
                F.min_by(name, "line_no").alias(name)
                for name in columns_except(lines, "file_name", "line")
            ),
            F.expr("int(count(*)) AS n_lines"),
            F.expr(
                r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') AS line"
            ),
        )
    )
    single_line = with_spans.filter("span IS NULL").selectExpr(
        *lines.columns, "1 AS n_lines"
    )
    rejected = validated.filter("problem IS NOT NULL").select(*_LINE_COLUMNS, "problem")
    return single_line.unionByName(assembled.drop("span")), rejected


def summarize_files(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """For each ``file_name``, check line 1 against the layout's header and count later lines by validation outcome."""
    problem = F.coalesce(layout.problem(lines), F.lit("good"))
    is_header = (F.col("line_no") == 1) & (F.col("line") == ",".join(layout.header))
    outcome = F.when(F.col("line_no") > 1, problem).when(is_header, "header")
    counts = lines.groupBy("file_name", outcome.alias("outcome")).count()
    return counts.groupBy("file_name").agg(
        F.expr("bool_or(outcome <=> 'header') AS header_ok"),
        F.expr("sum(if(outcome != 'header', count, 0)) AS n_lines"),
        *(
            F.expr(f"sum(if(outcome = '{name}', count, 0)) AS n_{name}")
            for name in ("good", "bad_quoting", "wrong_width")
        ),
    )


def column_types(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest type of each column from the well-formed records, with non-null and null counts."""
    valid_records = records.filter(layout.problem(records).isNull())
    fields = valid_records.select(
        "*", F.posexplode(csv.split_raw_fields(F.col("line"))).alias("position", "raw")
    )
    value = F.col("value")
    return (
        fields.withColumn("value", csv.field_value(F.col("raw")))
        .groupBy(
            "position", layout.names(records)[F.col("position")].alias("column_name")
        )
        .agg(
            infer_narrowest_type(value).alias("inferred_type"),
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_null"),
        )
    )


def _span_error(num_fields: int | Column) -> Column:
    """Build an aggregate over a record's lines that returns its error, or null if counts alone detect none."""
    line, is_inner = F.col("line"), ~F.col("odd")
    is_first = F.expr("odd AND unclosed")
    is_last = F.expr("odd AND NOT unclosed")
    has_opening_quote = F.bool_or(is_first & csv.opens_quoted_field(line))
    is_quoted_throughout = has_opening_quote & F.bool_and(
        F.col("odd") | csv.continues_quoted_field(line)
    )
    is_never_quoted = ~has_opening_quote & ~F.bool_or(is_inner & line.contains(',"'))
    # Each inner line with a comma outside quotes adds a field to the record.
    added_fields = F.when(
        is_never_quoted, F.count_if(is_inner & line.contains(","))
    ).otherwise(
        F.count_if(is_inner & line.contains(",") & ~csv.continues_quoted_field(line))
    )
    has_invalid_closing_quote = is_quoted_throughout & ~F.bool_or(
        is_last & csv.closes_quoted_field(line)
    )
    size_error = F.format_string(
        "the record at line %d of %s is too large to hold",
        F.min("line_no"),
        "file_name",
    )
    return (
        F.when(F.count_if("odd") < 2, "unfinished")
        .when(
            has_invalid_closing_quote | (added_fields >= F.max(F.lit(num_fields))),
            "stray_quote",
        )
        .when(
            F.sum(F.octet_length(line) + 1) > _MAX_RECORD_BYTES,
            F.raise_error(size_error),
        )
    )


def _with_span_id(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Add ``span``, a per-file id for each multiline record. It is null for single-line records.

    The running count of ``odd`` lines (those with an odd quote count) is a two-level prefix sum, taken
    within chunks and over the chunk totals, so a large file is distributed across many tasks.
    """
    chunk_key = ["file_name", "stretch"]
    has_odd_quotes = csv.has_odd_quotes(F.col("line"))
    chunked = lines.select(
        "*",
        F.expr(f"line_no div {chunk_lines} AS stretch"),
        has_odd_quotes.alias("odd"),
    )
    totals = chunked.groupBy(*chunk_key).agg(F.expr("count_if(odd) AS n"))
    offsets = totals.selectExpr(
        *chunk_key,
        "sum(n) OVER (PARTITION BY file_name ORDER BY stretch) - n AS earlier",
    )
    running_window = (
        Window.partitionBy(*chunk_key)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(chunked, materialize(offsets), chunk_key)
        .withColumn("seen", F.col("earlier") + F.count_if("odd").over(running_window))
        .withColumn("unclosed", F.expr("seen % 2 = 1"))
        .selectExpr(
            *lines.columns,
            "odd",
            "unclosed",
            "if(odd OR unclosed, (seen - 1) div 2, NULL) AS span",
        )
    )
