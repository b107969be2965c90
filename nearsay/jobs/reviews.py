"""Jobs that aggregate and export high-scoring reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators import reviews as stats
from nearsay.operators.frames import union_with_source
from nearsay.operators.reviews import HIGH_SCORE, filter_reviews
from nearsay.scratch import materialize
from nearsay.sources.csv_files import (
    BOOKS_LAYOUT,
    REVIEWS_LAYOUT,
    find_malformed_records,
    drop_header_lines,
    parse_books,
    parse_reviews,
)
from nearsay.sources.sinks import publish_reports, quarantine, replace_result
from nearsay.sources.versioned import TotalsTable

EXPORTED_COLUMNS = ["review_id", "title", "price", "user_id", "score", "text"]


def summarise_reviews(
    review_lines: DataFrame,
    book_lines: DataFrame,
    output: str,
    min_score: float = HIGH_SCORE,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write and print the ``score``, ``user`` and ``user_category`` reports from numbered CSV lines.

    Malformed lines are quarantined in ``bad_lines``. Reviews are parsed once and materialized
    with the text length instead of the full text before the reports are computed.
    """
    malformed_records = {
        "reviews": find_malformed_records(
            drop_header_lines(review_lines), REVIEWS_LAYOUT
        ),
        "books": find_malformed_records(drop_header_lines(book_lines), BOOKS_LAYOUT),
    }
    quarantine(
        union_with_source("kind", malformed_records), f"{output}/bad_lines", strict
    )

    filtered_reviews = filter_reviews(parse_reviews(review_lines), min_score)
    filtered_reviews = materialize(
        filtered_reviews.select("title", "price", "user_id", "score", "text_len")
    )
    reports = {
        "score": stats.score_stats(filtered_reviews),
        "user": stats.user_stats(filtered_reviews),
        "user_category": stats.user_category_stats(
            filtered_reviews, parse_books(book_lines)
        ),
    }
    return publish_reports(reports, output)


def export_reviews(
    reviews: DataFrame, output: str, min_score: float = HIGH_SCORE
) -> DataFrame:
    """Write high-scoring reviews to ``export`` as CSV files with headers, and return the data read back.

    A rerun overwrites the entire directory.
    """
    return replace_result(
        filter_reviews(reviews, min_score).select(*EXPORTED_COLUMNS),
        output,
        "export",
        "csv",
    )


def merge_user_stats(reviews: DataFrame, output: str, batch_id: str) -> DataFrame:
    """Merge one batch into the stored ``user_totals`` and return the cumulative per-user report.

    Earlier batches are not reread. The merge is idempotent: replaying a batch is a logged no-op,
    while reusing its ``batch_id`` for different reviews raises an error.
    """
    batch_totals = materialize(stats.user_totals(filter_reviews(reviews)))
    # Floating-point sums depend on row order, so exclude them from the checksum.
    checksum_columns = [
        name for name, data_type in batch_totals.dtypes if data_type != "double"
    ]
    (checksum,) = batch_totals.agg(F.bit_xor(F.xxhash64(*checksum_columns))).first()
    totals = TotalsTable(
        reviews.sparkSession, f"{output}/user_totals", batch_totals.schema, ["user_id"]
    )
    totals.merge(batch_totals, batch_id, checksum or 0)
    return stats.user_stats_from_totals(totals.read())
