"""Test the CLI end to end on files exported from the test tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nearsay.cli import main
from nearsay.operators.frames import union_with_source
from nearsay.operators.text.annotate import Models
from nearsay.plans import deliveries_sql, proximity_sql, reviews_sql, text_reports_sql
from nearsay.sources.tables import SCHEMAS, read_table, table_path
from tests.helpers import assert_matches_sql, create_df, collect_rows, sql_rows


@pytest.fixture(scope="module")
def files(tmp_path_factory, small_data_dir):
    """Create an input directory with one subdirectory of text files per record type."""
    input_dir = tmp_path_factory.mktemp("files")
    query = """
        SELECT kind, file_name, list(line ORDER BY line_no) FROM review_csv_lines GROUP BY ALL
        UNION ALL SELECT kind, 'lines.txt', list(line) FROM people_lines GROUP BY ALL"""
    for kind, file_name, lines in sql_rows(query, small_data_dir):
        (input_dir / kind).mkdir(exist_ok=True)
        (input_dir / kind / file_name).write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return input_dir


def run_cli(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize(
    ("command", "inputs", "table", "sql"),
    [
        ("pairs", "people connected", "pairs", proximity_sql.PROXIMITY_PAIRS),
        ("near", "people connected", "ids", proximity_sql.NEAR_CONNECTED),
        ("handshake-counts", "handshake", "counts", proximity_sql.HANDSHAKE_COUNTS),
        (
            "check-people",
            "people connected handshake",
            "issues",
            proximity_sql.PEOPLE_FILES_CONSISTENCY,
        ),
        ("load-reviews", "reviews", "reviews", deliveries_sql.TYPED_REVIEWS),
        ("infer-types", "reviews books", "columns", deliveries_sql.COLUMN_TYPES),
    ],
    ids=lambda value: value if len(value) < 30 else "sql",
)
def test_command_output_matches_reference_sql(
    spark, files, small_data_dir, output, command, inputs, table, sql
):
    run_cli(command, output=output, **{kind: files / kind for kind in inputs.split()})
    assert_matches_sql(spark.read.parquet(f"{output}/{table}"), sql, small_data_dir)


# Smoke tests for commands whose jobs are tested elsewhere: (command with inputs, one expected output directory).
OTHER_COMMANDS = [
    (
        "load-people people={files}/people connected={files}/connected handshake={files}/handshake",
        "tables",
    ),
    ("draw-people-files people={people} one-in=2", "connected"),
    ("flag-connected people={people} connected={connected_people}", "flagged"),
    ("validate-csv reviews={files}/reviews books={files}/books", "bad_lines"),
    ("load-reviews reviews={files}/reviews multiline", "reviews"),
    ("convert-csv files={files}/books", "."),
    ("merge-books books={files}/books initial={book_details}", "books"),
    ("export-reviews reviews={book_reviews}", "export"),
    ("merge-user-stats reviews={book_reviews}", "user_totals"),
    ("cleaned-review-text reviews={files}/reviews models={data}", "entity_tags"),
    ("train-sentiment examples={tagged_sentences} sentences", "held_out"),
    ("train-sentiment examples={files}/reviews multiline", "held_out"),
    ("train-tagger sentences={tagged_sentences} entities", "held_out"),
    ("stream-alerts people={people}* connected={connected_people}", "alerts"),
    ("stream-neighbor-counts people={people}* connected={connected_people}*", "counts"),
    ("stream-score-stats reviews={book_reviews}*", "score_stats"),
    (
        "stream-user-category-stats reviews={book_reviews}* books={book_details}",
        "totals",
    ),
    ("stream-monthly-sentiment reviews={book_reviews}* models={data}", "months"),
    ("stream-annotate reviews={book_reviews}* models={data}", "annotated"),
]


@pytest.mark.parametrize(
    ("line", "table"), OTHER_COMMANDS, ids=lambda value: value.split()[0]
)
def test_command_writes_output_table(spark, files, small_data_dir, output, line, table):
    paths = {name: table_path(small_data_dir, name) for name in SCHEMAS} | {
        "files": files,
        "data": small_data_dir,
    }
    command, *options = line.split()
    run_cli(
        command, *("--" + option.format(**paths) for option in options), output=output
    )
    assert list(Path(output, table).rglob("part-*"))


@pytest.mark.parametrize(
    ("command", "table", "count"),
    [
        ("count-entities", "entities", "n_mentions"),
        ("count-word-classes", "word_classes/sentiment=positive", "n_tokens"),
        ("count-entity-tags", "entity_tags", "n_tokens"),
    ],
)
def test_frequency_reports_are_sorted_by_count_descending(
    spark, small_data_dir, output, command, table, count
):
    run_cli(
        command,
        reviews=table_path(small_data_dir, "book_reviews"),
        models=small_data_dir,
        output=output,
    )
    counts = [
        n
        for part in sorted(Path(output, table).glob("part-*"))
        for n in pq.read_table(part)[count].to_pylist()
    ]
    assert len(counts) > 5 and counts == sorted(counts, reverse=True)


def test_builds_reports_from_saved_annotations(
    spark, small_data_dir, tmp_path, output, capsys
):
    run_cli(
        "annotate",
        reviews=table_path(small_data_dir, "book_reviews"),
        models=small_data_dir,
        output=tmp_path,
    )
    run_cli("report-annotations", annotated=tmp_path / "annotated", output=output)
    tables = {
        name: spark.read.parquet(f"{output}/{name}")
        for name in ("entities", "sentiment", "comparison", "pos")
    }
    assert_matches_sql(
        union_with_source("report", tables),
        text_reports_sql.WHOLE_ANNOTATION_REPORTS,
        small_data_dir,
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert {
        "sentiment",
        "entities_positive",
        "entities_negative",
        "pos_positive",
        "pos_negative",
    } <= set(stdout_lines)


def test_fitted_entity_weights_replace_pretrained_weights(
    spark, small_data_dir, tmp_path, output
):
    for name in Models._fields:
        read_table(spark, small_data_dir, name).write.parquet(
            table_path(tmp_path, name)
        )
    # Synthetic labels with an entity type unknown to the pretrained taggers.
    examples = [
        (key, ["I", "met", name], None, ["O", "O", "B-PET"], None)
        for key, name in enumerate(["Rex", "Bo"], 1)
    ]
    create_df(spark, SCHEMAS["tagged_sentences"], examples).write.parquet(
        f"{tmp_path}/sentences"
    )
    create_df(
        spark, "review_id bigint, text string", [(1, "I met Fido")]
    ).write.parquet(f"{tmp_path}/reviews.parquet")
    run_cli(
        "fit-entity-weights",
        sentences=tmp_path / "sentences",
        models=tmp_path,
        output=tmp_path,
    )
    run_cli(
        "annotate", reviews=tmp_path / "reviews.parquet", models=tmp_path, output=output
    )
    mentions_df = spark.read.parquet(f"{output}/annotated").selectExpr(
        "inline(flatten(mentions))"
    )
    assert collect_rows(mentions_df.select("entity", "label")) == [("Fido", "PET")]


def test_saved_network_tags_csv_files(spark, files, small_data_dir, tmp_path, output):
    run_cli(
        "fit-network",
        sentences=table_path(small_data_dir, "tagged_sentences"),
        models=small_data_dir,
        output=tmp_path,
    )
    run_cli(
        "tag-with-network",
        reviews=files / "reviews",
        network=tmp_path / "entity_network",
        output=output,
    )
    assert ("B-PER",) in collect_rows(
        spark.read.parquet(f"{output}/tokens").select("ner").distinct()
    )


def test_strict_mode_exits_and_reports_malformed_lines(spark, tmp_path, output):
    # One synthetic record and one intentionally truncated line.
    (tmp_path / "flagged.txt").write_text("1,0,0,Ann,30,ann@example.com,yes\n2,0\n")
    with pytest.raises(SystemExit, match="1 unreadable"):
        run_cli(
            "handshake-counts",
            "--strict",
            handshake=tmp_path / "flagged.txt",
            output=output,
        )
    assert collect_rows(
        spark.read.parquet(f"{output}/bad_lines").select("line", "problem")
    ) == [("2,0", "too_few_fields")]


def test_review_statistics_resolves_columns_by_header_and_prints_results(
    spark, tmp_path, output, capsys
):
    (tmp_path / "reviews.csv").write_text(
        'Id,review/text,Title,review/score,User_id\n7,"a ""b""",T,4.0,u\n8,c,T,5,u\n'
    )
    (tmp_path / "books.csv").write_text("categories,image,Title\nArt,,T\n")
    run_cli(
        "review-statistics",
        reviews=tmp_path / "reviews.csv",
        books=tmp_path / "books.csv",
        output=output,
    )
    assert collect_rows(spark.read.parquet(f"{output}/user_category")) == [
        ("u", "Art", 2, 4.5, None)
    ]
    assert "max_text_len" in capsys.readouterr().out


def test_extra_columns_are_loaded_validated_and_typed(spark, tmp_path, output):
    (tmp_path / "reviews.csv").write_text(
        "Id,Title,Price,User_id,review/score,review/time,review/text\n7,T,,u,4,1,x\n"
    )
    (tmp_path / "books.csv").write_text("Title,pages\nT,300\n")
    run_cli("load-reviews", reviews=tmp_path / "reviews.csv", output=output)
    for command in ("validate-csv", "infer-types"):
        run_cli(
            command,
            reviews=tmp_path / "reviews.csv",
            books=tmp_path / "books.csv",
            output=output,
        )
    assert collect_rows(spark.read.parquet(f"{output}/reviews")) == [
        (2, "T", None, "u", 4.0, 1, "x", [("Id", "7")])
    ]
    assert (
        collect_rows(
            spark.read.parquet(f"{output}/files").select("header_ok", "n_good")
        )
        == [(False, 1)] * 2
    )
    assert ("books", 1, "pages", "int", 1, 0) in collect_rows(
        spark.read.parquet(f"{output}/columns")
    )


def test_join_csv_preserves_all_columns(spark, tmp_path, output):
    (tmp_path / "reviews.csv").write_text(
        "Id,Title,review/score,review/text\n7,T,4.5,x\n"
    )
    (tmp_path / "books.csv").write_text("pages,Title\n300,T\n")
    run_cli(
        "join-csv",
        reviews=tmp_path / "reviews.csv",
        books=tmp_path / "books.csv",
        output=output,
    )
    assert collect_rows(spark.read.parquet(f"{output}/joined")) == [
        (2, 2, 7, "T", 4.5, "x", 300)
    ]


def test_models_fitted_from_scratch_annotate_csv_files(
    spark, files, small_data_dir, tmp_path, output
):
    models_dir = tmp_path / "models"
    vectors_path = tmp_path / "vectors.txt"
    vectors_path.write_text("the 0.5 -1\nbook 1 2\n")
    run_cli("load-vectors", files=vectors_path, dimensions=2, output=models_dir)
    table_paths = [
        table_path(small_data_dir, name)
        for name in ("book_reviews", "tagged_sentences")
    ]
    run_cli(
        "fit-models",
        reviews=table_paths[0],
        sentences=table_paths[1],
        output=models_dir,
    )
    run_cli(
        "review-text",
        "--multiline",
        reviews=files / "reviews" / "*.csv",
        models=models_dir,
        cap=50,
        output=output,
    )

    names = ["sentiment", "entities_positive", "pos_positive"]
    reports_df = union_with_source(
        "report", {name: spark.read.parquet(f"{output}/{name}") for name in names}
    )
    counts = {
        name: [row.n for row in reports_df.filter(f"report = '{name}'").collect()]
        for name in names
    }
    assert sum(counts["sentiment"]) == 50
    assert all(
        len(counts[name]) == 20 and counts[name] == sorted(counts[name], reverse=True)
        for name in names[1:]
    )


def test_query_writes_result_and_lists_choices_for_unknown_name(
    spark, small_data_dir, output
):
    run_cli(
        "query",
        name="review_score_stats",
        data=small_data_dir,
        output=output,
        file_format="orc",
    )
    assert_matches_sql(spark.read.orc(output), reviews_sql.SCORE_STATS, small_data_dir)
    with pytest.raises(SystemExit, match="dense_crowds"):
        run_cli("query", name="nothing", data=small_data_dir)
