"""Tests for CSV files with any number of columns. All files are synthetic, and some are deliberately malformed."""

import pytest

from nearsay.jobs.wide_join import join_all_columns
from nearsay.settings import BROADCAST_BYTES, ROWS_PER_TASK
from nearsay.sources.wide_csv import (
    deduplicate_column_names,
    parse_file_headers,
    parse_wide,
    find_header_anomalies,
)
from tests.helpers import assert_rows_equal, create_df, collect_rows

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"

REVIEW_FILES = {
    "a": [
        "Title,review/score,review/text,n.`x`",
        '7,4," a ""b""", 1 ',
        "07,5,c,",
        "7,5, ,1",
        "7,3,d,3000000000",
        "7",
    ],
    "b": ["review/text,title,review/score,Title", "e,t,4.5,7", "f,t,5,"],
    "c": ["Title,review/score,review/text,n.`x`"],
    "d": ["Title,Title,review/score,review/text", "7,7,5,g"],
}
BOOK_FILES = {"a": ["Title,review/text,unused", "7,1e2,", "7,1e2,", ",3,"]}


def make_lines_df(spark, files):
    lines = [
        (file_name, line_no, line)
        for file_name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return create_df(
        spark, LINES_SCHEMA, [(line_id, *line) for line_id, line in enumerate(lines, 1)]
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_unions_files_by_exact_column_name_and_joins_titles_as_strings(
    spark, output, configure, may_broadcast
):
    if not may_broadcast:
        configure(BROADCAST_BYTES, 0)
        configure(ROWS_PER_TASK, 2)
    joined = join_all_columns(
        make_lines_df(spark, REVIEW_FILES), make_lines_df(spark, BOOK_FILES), output
    )
    assert spark.read.parquet(f"{output}/joined").dtypes[2:] == [
        ("Title", "int"),
        ("review/text", "string"),
        ("review/score", "double"),
        ("title_2", "string"),
        ("n.`x`", "bigint"),
        ("review/text_2", "double"),
        ("unused", "string"),
    ]
    expected_reviews = {2: (7, ' a "b"', 4.0, None, 1), 8: (7, "e", 4.5, "t", None)}
    assert_rows_equal(
        joined.table,
        [
            (review_id, book_id, *row, 100.0, None)
            for review_id, row in expected_reviews.items()
            for book_id in (2, 3)
        ],
    )
    cells = collect_rows(joined.cells())
    assert len(cells) == 4 * 7
    assert (2, 3, "books", "review/text", "double", None, 100.0, None) in cells
    assert ("books", "review/text", "double", "review/text_2") in collect_rows(
        spark.read.parquet(f"{output}/columns")
    )

    header_anomalies_df, bad_lines_df = (
        spark.read.parquet(f"{output}/{name}") for name in ("odd_headers", "bad_lines")
    )
    assert collect_rows(header_anomalies_df.select("file_name", "problem")) == [
        ("b", "differs"),
        ("d", "repeated_name"),
    ]
    assert collect_rows(bad_lines_df.select("line", "problem")) == [
        ("7", "wrong_width"),
        ("7,7,5,g", "unusable_header"),
    ]


def test_reports_invalid_header_reasons_and_flags_headers_tied_for_most_common(spark):
    expected_by_header = {
        "x,y": "differs",
        "y,x": "differs",
        '"x"y': "bad_quoting",
        'x,""': "empty_name",
        "": "empty_name",
    }
    lines = [(0, line, 1, line) for line in expected_by_header] + [
        (0, "late", 2, "x"),
        *[(0, "twice", 1, "x,y")] * 2,
    ]
    problems_by_file = dict(
        collect_rows(
            find_header_anomalies(
                parse_file_headers(create_df(spark, LINES_SCHEMA, lines))
            ).select("file_name", "problem")
        )
    )
    assert problems_by_file == expected_by_header | {
        "late": "no_header",
        "twice": "several_headers",
    }


def test_empty_input_produces_no_cells(spark, output):
    cells_df = join_all_columns(
        make_lines_df(spark, {}), make_lines_df(spark, {}), output
    ).cells()
    assert len(cells_df.columns) == 8 and not cells_df.count()


def test_raises_when_max_columns_is_exceeded(spark):
    lines_df = make_lines_df(spark, {"a": ["x,y"], "b": ["z"]})
    with pytest.raises(ValueError, match="more than 2 columns"):
        parse_wide(lines_df, parse_file_headers(lines_df), max_columns=2)


def test_deduplicated_column_names_do_not_collide_with_existing_names():
    assert deduplicate_column_names(["a", "A", "a_2", "a"]) == [
        "a",
        "A_3",
        "a_2",
        "a_4",
    ]
