"""Tests for reading and writing text formats. All malformed lines are synthetic test data."""

import random

import pytest
from pyspark.errors import PySparkException

from nearsay.jobs import deliveries
from nearsay.jobs import people as people_jobs
from nearsay.jobs.reviews import export_reviews, summarise_reviews
from nearsay.operators import records
from nearsay.settings import CROWD_SIZE, Setting
from nearsay.sources import csv_files
from nearsay.sources.csv_files import CsvLayout
from nearsay.sources.people_files import (
    parse_people,
    read_lines,
    read_people,
    write_people,
)
from nearsay.sources.sinks import BadLinesError, write_result
from nearsay.sources.tables import SCHEMAS
from nearsay.sources.word_vectors import read_word_vectors, write_word_vectors
from tests.helpers import assert_rows_equal, create_df, collect_rows

TWO_COLUMN_LAYOUT = CsvLayout(("A", "B"), {"A": "a", "B": "b"})

EDGE_CASE_TEXTS = [
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    " pad ",
    "a\nb",
    "a\r\nb",
    "\r",
    "\t",
]
EDGE_CASE_TEXTS += [
    "#x",
    "null",
    "\u00a0",
    "\u2028\x85",
    "nul\x00l",
    "\ufeffmark",
    "👍é",
    "long " * 20_000,
]


def make_lines_df(spark, **files):
    lines = [
        (name, *line)
        for name, content in files.items()
        for line in enumerate(content, 1)
    ]
    schema = "line_id bigint, file_name string, line_no int, line string"
    return create_df(spark, schema, [(i, *row) for i, row in enumerate(lines)])


def fields_of(record):
    """Parse a CSV record character by character. Return its fields, or None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in record:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == ",":
            fields.append("")
            state = "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else [field or None for field in fields]


def make_random_lines(seed, count):
    rng = random.Random(seed)
    fragments = ['"', '""', ",", ',"', "a", " ", "\\", "é"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(count)]


def test_parse_records_matches_reference_parser(spark):
    lines = make_random_lines(1, 3000) + ['a,"' + 'x""' * 50_000 + '"', "," * 50_000]
    parsed = list(enumerate(map(fields_of, lines), 1))
    lines_df = make_lines_df(spark, only=lines)
    valid = [
        (line_no, *fields) for line_no, fields in parsed if fields and len(fields) == 2
    ]
    assert_rows_equal(
        csv_files.parse_records(lines_df, TWO_COLUMN_LAYOUT).select(
            "line_no", "a", "b"
        ),
        valid,
    )
    malformed = [
        (line_no, "wrong_width" if fields else "bad_quoting")
        for line_no, fields in parsed
        if len(fields or []) != 2
    ]
    assert_rows_equal(
        csv_files.find_malformed_records(lines_df, TWO_COLUMN_LAYOUT).select(
            "line_no", "problem"
        ),
        malformed,
    )


@pytest.mark.parametrize("stretch_lines", [3, 10_000])
def test_join_lines_matches_sequential_scan_of_each_file(spark, stretch_lines):
    files = {
        "first": make_random_lines(2, 1500),
        "second": make_random_lines(3, 1500),
        "cut": ['a,"never', "closed"],
    }
    expected = []
    for name, lines in files.items():
        pending = []
        for line_no, line in enumerate(lines, 1):
            pending.append(line)
            if "".join(pending).count('"') % 2 == 0:
                fields = fields_of("\n".join(pending))
                if fields and len(fields) == 2:
                    expected.append(
                        (name, line_no - len(pending) + 1, len(pending), *fields)
                    )
                pending = []
    joined, rejected = records.join_lines(
        make_lines_df(spark, **files).repartition(5), 2, stretch_lines
    )
    assert_rows_equal(
        csv_files.parse_records(joined, TWO_COLUMN_LAYOUT).drop("line_id"), expected
    )
    assert (
        sum(n for (n,) in collect_rows(joined.select("n_lines"))) + rejected.count()
        == 3002
    )
    assert (
        collect_rows(rejected.filter("file_name = 'cut'").select("problem"))
        == [("unfinished",)] * 2
    )


def test_lines_between_two_stray_quotes_are_rejected_without_being_joined(spark):
    lines = make_lines_df(
        spark, only=['5" disk,x', *['a,"b"'] * 50, '3" disk,y', "c,d"]
    )
    joined, rejected = records.join_lines(lines, 2)
    assert collect_rows(joined.select("line")) == [("c,d",)]
    assert collect_rows(rejected.groupBy("problem").count()) == [("stray_quote", 52)]


@pytest.mark.parametrize(
    ("first", "last"), [('5" disk,x', '3" disk,y'), ('a,"cut', 'b,"cut again')]
)
def test_million_unquoted_lines_between_stray_quotes_are_not_joined(spark, first, last):
    line_expr = f"CASE id WHEN 0 THEN '{first}' WHEN 999999 THEN '{last}' ELSE 'a,b' END AS line"
    lines = spark.range(10**6).selectExpr(
        "id AS line_id", "'f' AS file_name", "id AS line_no", line_expr
    )
    joined, rejected = records.join_lines(lines, 2)
    assert joined.isEmpty() and collect_rows(rejected.groupBy("problem").count()) == [
        ("stray_quote", 10**6)
    ]


def test_oversized_record_error_reports_file_and_line(spark, monkeypatch):
    monkeypatch.setattr(records, "_MAX_RECORD_BYTES", 100)
    with pytest.raises(PySparkException, match="line 2 of only"):
        records.join_lines(
            make_lines_df(spark, only=["a,b", 'a,"long', *["text"] * 50, 'end"']), 2
        )


def test_single_nonconforming_value_widens_inferred_type(spark):
    lines = [
        '1," +2 ",3,4,,7',
        "2147483647,2147483648,9223372036854775808,1e999,,1d",
        '-0,,.5,4,"",7',
        "too,short",
    ]
    types = records.column_types(
        make_lines_df(spark, only=lines), CsvLayout(tuple("abcdef"), {})
    )
    expected = [
        ("int", 3),
        ("bigint", 2),
        ("double", 3),
        ("string", 3),
        ("string", 0),
        ("string", 3),
    ]
    assert collect_rows(types) == [
        (i, "abcdef"[i], dtype, n, 3 - n) for i, (dtype, n) in enumerate(expected)
    ]


def test_summary_includes_files_without_header_or_records(spark):
    lines = make_lines_df(
        spark, empty=["A,B"], headless=["dropped", "A,B", "", '"x"y,z'], other=["a,b"]
    )
    summary = records.summarize_files(
        lines.filter("line != 'dropped'"), TWO_COLUMN_LAYOUT
    )
    assert collect_rows(summary) == [
        ("empty", True, 0, 0, 0, 0),
        ("headless", False, 3, 1, 1, 1),
        ("other", False, 0, 0, 0, 0),
    ]


def test_line_numbers_are_stable_when_split_size_changes_before_evaluation(
    spark, tmp_path
):
    for name in ("a.csv", "b c.csv"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\r\n" for line_no in range(1, 401))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = csv_files.read_numbered_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines = collect_rows(lines_df.filter("line_no > 1").drop("file_name"))
    files = enumerate(("a.csv", "b c.csv"))
    assert lines == [
        (400 * i + line_no, line_no, f"{name} {line_no}")
        for i, name in files
        for line_no in range(2, 401)
    ]


def test_line_numbering_does_not_materialize_input(spark, tmp_path, configure):
    (tmp_path / "a.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 1001))
    )
    configure(Setting("spark.sql.files.maxPartitionBytes", 0), 500)
    lines_df = csv_files.read_numbered_lines(spark, str(tmp_path))
    assert [path.rpartition("/")[2] for path in lines_df.inputFiles()] == ["a.csv"]
    filtered = lines_df.filter("line LIKE '%7'").select("line_id", "line_no", "line")
    assert collect_rows(filtered) == [
        (line_no, line_no, str(line_no)) for line_no in range(7, 1001, 10)
    ]


@pytest.mark.parametrize("n_odd_lines", [1, 500])
def test_each_file_is_parsed_with_its_own_header_regardless_of_size(
    spark, tmp_path, output, n_odd_lines
):
    files = {
        "renamed": ("A,other", "1,2", ("1", "2"), []),
        "reordered": ('"B",A', "2,1", ("1", "2"), []),
        "wider": ("C,A,B", '"3\n3",1,2', ("1", "2"), []),
        "lacking": ("B,C,D", "2,3,4", (None, "2"), ["A"]),
        "headless": ("0,0", "1,2", ("1", "2"), []),
    }
    (tmp_path / "usual.csv").write_text("A,B\n" + "1,2\n" * 30)
    for name, (header, line, _, _) in files.items():
        (tmp_path / f"{name}.csv").write_text(f"{header}\n" + f"{line}\n" * n_odd_lines)
    lines = deliveries.read_delivery(
        spark, f"{tmp_path}/*.csv", TWO_COLUMN_LAYOUT, output
    )
    stem_expr = "regexp_extract(file_name, '([a-z]+).csv')"
    loaded = deliveries.load_multiline_reviews(
        lines, output, TWO_COLUMN_LAYOUT
    ).selectExpr(f"{stem_expr} AS name", "a", "b")
    expected = [
        ("usual", "1", "2", 30),
        *((name, *fields, n_odd_lines) for name, (_, _, fields, _) in files.items()),
    ]
    assert_rows_equal(loaded.groupBy(loaded.columns).count(), expected)
    reported = spark.read.parquet(f"{output}/odd_headers/*").selectExpr(
        stem_expr, "line", "lacks"
    )
    assert_rows_equal(
        reported,
        [(name, header, missing) for name, (header, _, _, missing) in files.items()],
    )
    with pytest.raises(BadLinesError, match="1 of them lacking"):
        deliveries.read_delivery(
            spark, f"{tmp_path}/*.csv", TWO_COLUMN_LAYOUT, output, strict=True
        )


def test_jobs_report_exactly_the_malformed_csv_lines(spark, output):
    malformed = {
        "T,1": "wrong_width",
        '"T"x,1,u,5,1,a': "bad_quoting",
        'T,1,u,5,1,"cut': "bad_quoting",
    }
    reviews = make_lines_df(
        spark,
        only=[",".join(csv_files.REVIEWS_LAYOUT.header), "T,1,u,5,1,fine", *malformed],
    )
    books = make_lines_df(
        spark, only=[",".join(csv_files.BOOKS_LAYOUT.header), "T,a,1,c", "short"]
    )
    deliveries.load_reviews(reviews, f"{output}/typed")
    deliveries.load_multiline_reviews(reviews, f"{output}/joined")
    deliveries.validate_files(reviews, books, f"{output}/checked")
    summarise_reviews(reviews, books, f"{output}/summed")
    expected = {
        "typed/quarantine": malformed,
        "joined/quarantine": malformed | {'T,1,u,5,1,"cut': "unfinished"},
    }
    expected |= dict.fromkeys(
        ["checked/bad_lines", "summed/bad_lines"], malformed | {"short": "wrong_width"}
    )
    for folder, problems in expected.items():
        assert_rows_equal(
            spark.read.parquet(f"{output}/{folder}").select("line", "problem"),
            problems.items(),
        )


def test_people_loader_quarantines_exactly_the_malformed_lines(spark, output):
    lines = create_df(
        spark,
        "line string",
        [("1,2,3,n,4,e",), ("2,x,3,n,4,e,no",), ("3,2,3,n,4,e,no",)],
    )
    people_jobs.load_people_files(lines, lines, lines, output)
    expected = [
        (kind, "2,x,3,n,4,e,no", "bad_coordinate") for kind in people_jobs.KINDS
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine"),
        [*expected, ("handshake", "1,2,3,n,4,e", "too_few_fields")],
    )


@pytest.mark.parametrize("pile", [0, 60])
@pytest.mark.parametrize(
    ("job", "n_files"),
    [
        (people_jobs.list_pairs, 2),
        (people_jobs.list_near_connected, 2),
        (people_jobs.count_handshakes, 1),
    ],
)
def test_proximity_job_scans_each_input_once(
    spark, configure, output, job, n_files, pile
):
    configure(CROWD_SIZE, 20)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    line_expr = f"concat_ws(',', id, if(id < {pile}, 0, 5 * id), '0,n,4,e,yes') AS line"
    lines = spark.range(0, 1000, 1, 1).selectExpr(line_expr)
    assert not job(
        *[lines.mapInArrow(count_rows, "line string")] * n_files, output
    ).isEmpty()
    assert rows_read.value == 1000 * n_files


def test_lenient_readers_unescape_quotes_and_support_multiline_records(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text(
        'review/score,review/text\n4.0,"He said ""wow"", twice"\n5,""\n3,"two\nlines"\n'
    )
    texts = ["two\nlines", 'He said "wow", twice', None]
    assert collect_rows(
        csv_files.read_table_csv(spark, str(path), multiline=True)
    ) == list(zip([3.0, 4.0, 5.0], texts))
    assert collect_rows(
        csv_files.read_raw_csv(spark, str(path), multiline=True)
    ) == list(zip(["3", "4.0", "5"], texts))
    assert csv_files.read_raw_csv(spark, str(path)).count() == 4


def test_export_preserves_values_and_overwrites_on_rerun(spark, output):
    schema = "review_id bigint, title string, price double, user_id string, score double, text string"
    reviews = [
        (i, text, 0.1 + i / 3e300, text, 4 + i / 7, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_rows(export_reviews(create_df(spark, schema, reviews), output))
        == reviews
    )
    second_export = export_reviews(
        create_df(spark, schema, [(1, " ", None, "", 5.0, "x")]), output
    )
    assert collect_rows(second_export) == [(1, " ", None, None, 5.0, "x")]
    for recursive in (False, True):
        raw_df = spark.read.csv(
            f"{output}/export", header=True, recursiveFileLookup=recursive
        )
        assert collect_rows(raw_df) == [("1", " ", None, None, "5.0", "x")]


def test_export_rejects_directory_it_did_not_create(spark, tmp_path):
    (tmp_path / "export").mkdir()
    with pytest.raises(FileExistsError, match="earlier result"):
        export_reviews(create_df(spark, SCHEMAS["book_reviews"], []), str(tmp_path))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_write_result_round_trips_and_never_overwrites(spark, output, file_format):
    df = create_df(spark, "n int, text string", enumerate(EDGE_CASE_TEXTS))
    assert collect_rows(write_result(df, output, file_format)) == collect_rows(df)
    with pytest.raises(PySparkException, match="already exists"):
        write_result(df, output, file_format)


def test_merge_books_is_idempotent(spark, output):
    existing = create_df(
        spark, SCHEMAS["book_details"], [("A", "x", None, None), ("B", "y", None, None)]
    )
    lines = make_lines_df(
        spark,
        books=[
            ",".join(csv_files.BOOKS_LAYOUT.header),
            "A,old,1,c",
            "A,new,,",
            "C,z,2,d",
            ",z,3,e",
            "B",
        ],
    )
    first, second = (
        collect_rows(deliveries.merge_books(lines, output, existing)) for _ in range(2)
    )
    expected = [("A", "new", None, None), ("B", "y", None, None), ("C", "z", "2", "d")]
    assert [row[-1] for row in first] == ["updated", "kept", "inserted"]
    assert [row[:-1] for row in first] == [row[:-1] for row in second] == expected
    assert collect_rows(
        spark.read.parquet(f"{output}/quarantine/*").select("line")
    ) == [("B",), ("B",)]


@pytest.mark.parametrize(
    ("line", "flagged", "expected"),
    [
        ('01, +1.e1 ,.5,"a,,', False, ("01", 10.0, 0.5, '"a', "", "", None, None)),
        ("1,2,3,n,4,e,yes ,more", True, ("1", 2.0, 3.0, "n", "4", "e", "yes ", None)),
        ("1,2,3,n,4,e", True, (*[None] * 7, "too_few_fields")),
        *(
            (f"1,{x},3,n,4,e", False, (*[None] * 7, "bad_coordinate"))
            for x in ("", "NaN", "1e999", "1d", "\t1", "٣")
        ),
    ],
)
def test_parse_people(spark, line, flagged, expected):
    assert collect_rows(
        parse_people(create_df(spark, "line string", [(line,)]), flagged).drop("line")
    ) == [expected]


def test_people_files_round_trip_and_strict_read_fails_on_malformed_line(spark, output):
    schema = "id string, x double, y double, name string, age int, email string, handshake string"
    valid = [
        ("01", 0.1, -1e300, 'Zoë "Z"', None, "", "yes"),
        ("2", 1.0, 1.0, " pad ", 80, "z@example.com", "no"),
    ]
    write_people(
        create_df(spark, schema, [*valid, ("3", None, 1.0, None, None, None, "no")]),
        output,
    )
    assert collect_rows(read_people(spark, output, flagged=True, strict=False)) == valid
    with pytest.raises(PySparkException, match="bad_coordinate"):
        read_people(spark, output).collect()


def test_generated_people_files_are_consistent_and_independent_of_row_order(
    spark, output
):
    people = spark.range(300).selectExpr(
        "id % 200 AS person_id", "1D x", "2D y", "'n' name", "NULL age", "'e' email"
    )
    generated = people_jobs.generate_people_files(people, f"{output}/first")
    assert collect_rows(generated) == collect_rows(
        people_jobs.generate_people_files(people.repartition(3), f"{output}/second")
    )
    files = [read_lines(spark, f"{output}/first/{kind}") for kind in people_jobs.KINDS]
    assert [lines.count() for lines in files] == [
        300,
        generated.filter("handshake = 'yes'").count(),
        300,
    ]
    assert people_jobs.check_people_files(*files, output).isEmpty()


def test_word_vectors_round_trip_with_edge_case_words(spark, output):
    vectors = [
        (word, [1e-30, -2.5, 3e30])
        for word in ['"', ",", "42", "Two  words", " ", "", "книга", "a\nb"]
    ]
    df = create_df(spark, SCHEMAS["word_vectors"], vectors)
    write_word_vectors(df, output)
    assert collect_rows(read_word_vectors(spark, output, 3)) == [
        row for row in collect_rows(df) if "\n" not in row[0]
    ]


@pytest.mark.parametrize(
    "line", ["1 2 3", "word 1 2", "word 1 x 3", "word 1 NaN 3", ""]
)
def test_read_word_vectors_fails_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "vectors.txt").write_text(f"good 1 2 3\n{line}\n")
    with pytest.raises(PySparkException, match="a word and 3 numbers"):
        read_word_vectors(spark, str(tmp_path), 3).collect()
