"""Tests for versioned tables and streams across multiple batches, with failures injected around commits."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from nearsay.jobs.reviews import merge_user_stats
from nearsay.plans import proximity_sql, reviews_sql, streams_sql
from nearsay.plans.inputs import read_models
from nearsay.sources.folders import Folder
from nearsay.sources.tables import read_file_stream, read_table
from nearsay.sources.versioned import TotalsTable, UpsertTable, VersionedTable
from nearsay.streaming import proximity, reviews
from tests.helpers import assert_matches_sql, create_df, collect_rows

NUM_BATCHES = 3


class FileStreamSource:
    """Test source that writes each table to a streaming input directory in NUM_BATCHES unordered batches."""

    def __init__(self, spark, data_dir, input_dir):
        self.spark = spark
        self.data_dir = data_dir
        self._folder = input_dir
        self._names = set()

    def table(self, name):
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name):
        self._names.add(name)
        (self._folder / name).mkdir(exist_ok=True)
        return read_file_stream(self.spark, str(self._folder / name), name)

    def deliver(self, batch_id):
        for name in self._names:
            batch_filter = f"pmod(xxhash64('{name}', monotonically_increasing_id()), {NUM_BATCHES}) = {batch_id}"
            self.table(name).filter(batch_filter).write.parquet(
                str(self._folder / name), mode="append"
            )


def alerts(inbox, output):
    return proximity.alert_near_connected(
        inbox.stream("people"), inbox.table("connected_people"), output
    )


def neighbor_counts(inbox, output):
    return proximity.track_neighbor_counts(
        inbox.stream("people"), inbox.stream("connected_people"), output
    )


def score_stats(inbox, output):
    return reviews.track_score_stats(inbox.stream("book_reviews"), output)


def user_category_stats(inbox, output):
    return reviews.track_user_category_stats(
        inbox.stream("book_reviews"), inbox.table("book_details"), output
    )


def monthly_sentiment(inbox, output):
    return reviews.track_monthly_sentiment(
        inbox.stream("book_reviews"), inbox.table("sentiment_weights"), output
    )


def annotations(inbox, output):
    return reviews.annotate_review_stream(
        inbox.stream("book_reviews"), read_models(inbox.spark, inbox.data_dir), output
    )


FINAL_STATE_SQL = {
    alerts: proximity_sql.NEAR_PEOPLE,
    neighbor_counts: proximity_sql.NEIGHBOR_COUNTS,
    score_stats: reviews_sql.SCORE_STATS,
    user_category_stats: reviews_sql.USER_CATEGORY_STATS,
    monthly_sentiment: streams_sql.MONTHLY_SENTIMENT,
    annotations: streams_sql.JOINED_ANNOTATIONS,
}


def inject_commit_failure(patch, taking_effect):
    """Make table commits fail: just after writing the commit marker if `taking_effect`, otherwise just before."""
    original_touch = Folder.touch

    def failing_touch(folder, name):
        is_commit = name.startswith("_commits/")
        if taking_effect or not is_commit:
            original_touch(folder, name)
        if is_commit:
            raise OSError("stopped on purpose")

    patch.setattr(Folder, "touch", failing_touch)


@pytest.mark.parametrize("start", FINAL_STATE_SQL)
def test_stream_is_exactly_once_across_restarts(
    spark, small_data_dir, tmp_path, output, monkeypatch, start
):
    source = FileStreamSource(spark, small_data_dir, tmp_path)
    assert start(source, output).catch_up().isEmpty()
    for batch_id in range(NUM_BATCHES):
        source.deliver(batch_id)
        if batch_id:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                inject_commit_failure(patch, taking_effect=batch_id == 1)
                start(source, output).catch_up()
        result = start(source, output).catch_up()
    assert_matches_sql(result, FINAL_STATE_SQL[start], small_data_dir)


@pytest.mark.parametrize("lost", ["progress", "totals"])
def test_stream_restart_raises_when_checkpoint_or_table_is_missing(
    spark, small_data_dir, tmp_path, output, lost
):
    source = FileStreamSource(spark, small_data_dir, tmp_path)
    stream = user_category_stats(source, output)
    source.deliver(0)
    stream.catch_up()
    Path(output, lost).rename(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="does not belong"):
        stream.catch_up()


def test_compaction_bounds_directory_count_and_preserves_batch_labels(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    for batch_id in range(50):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}")
        table.compact("id")
        assert len(table.live_folders()) <= 12
    table.append(spark.range(1), "batch-0")
    assert collect_rows(table.read()) == [(batch_id,) for batch_id in range(50)]


def test_merge_logs_replayed_batch_and_rejects_different_batch_with_same_name(
    spark, small_data_dir, output, caplog
):
    reviews_df = read_table(spark, small_data_dir, "book_reviews")
    for _ in range(2):
        merge_user_stats(reviews_df.filter("review_id % 2 = 0"), output, "inbox")
    assert "'inbox' before" in caplog.text
    with pytest.raises(ValueError, match="new name"):
        merge_user_stats(reviews_df, output, "inbox")


def test_stream_output_is_readable_while_query_runs(
    spark, small_data_dir, tmp_path, output
):
    source = FileStreamSource(spark, small_data_dir, tmp_path)
    stream = score_stats(source, output)
    query = stream.follow("0 seconds")
    try:
        for batch_id in range(NUM_BATCHES):
            source.deliver(batch_id)
            query.processAllAvailable()
        assert_matches_sql(stream.read(), reviews_sql.SCORE_STATS, small_data_dir)
    finally:
        query.stop()


def test_merge_user_stats_is_idempotent_across_retries(
    spark, small_data_dir, output, monkeypatch
):
    reviews_df = read_table(spark, small_data_dir, "book_reviews")
    for batch_id in (2, 0, 1):
        merge_args = (
            reviews_df.filter(f"review_id % {NUM_BATCHES} = {batch_id}"),
            output,
            f"in/2021.{batch_id} *",
        )
        with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
            inject_commit_failure(patch, taking_effect=batch_id == 0)
            merge_user_stats(*merge_args)
        merge_user_stats(*merge_args)
    assert_matches_sql(
        merge_user_stats(*merge_args), reviews_sql.USER_STATS, small_data_dir
    )


def test_failed_write_leaves_table_unchanged(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    table.append(spark.range(2))
    snapshot = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")
        )
    assert collect_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(5, 6))
    assert collect_rows(table.read()) == [(5,)] and collect_rows(snapshot) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(TotalsTable, [(None, 10), ("a", 7)]), (UpsertTable, [(None, 4), ("a", None)])],
)
def test_keyed_tables_merge_null_keys_before_and_after_compaction(
    spark, output, kind, expected
):
    changes = [
        [(None, 1), ("a", 7)],
        [(None, 2)],
        [(None, 3), ("a", None)],
        [],
        [(None, 4)],
    ]
    batches = [create_df(spark, "key string, n bigint", change) for change in changes]
    table = kind(spark, output, batches[0].schema, ["key"], fold_after=2)
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        table.merge(batches[batch_id], str(batch_id))
    assert collect_rows(table.read()) == expected
