"""Statistics for high-scoring reviews. ``filtered_reviews`` is always the output of :func:`filter_reviews`.

Keys are matched exactly, and null keys form their own group. The per-user reports are split into
totals, which are additive across deliveries and batches, and a final step that computes the averages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.operators.frames import share_of_total
from nearsay.operators.joins import lookup_join
from nearsay.operators.ranking import top_k

HIGH_SCORE = 4
LOW_SCORE = 2

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 8 KB per group.
_SKETCH_BITS = 14


def filter_reviews(reviews: DataFrame, min_score: float = HIGH_SCORE) -> DataFrame:
    """Keep reviews scoring at least ``min_score`` with a non-empty title and non-blank text, and add ``text_len``."""
    filtered_reviews = reviews.filter(F.col("score") >= min_score).filter(
        "title != '' AND text IS NOT NULL AND trim(text) != ''"
    )
    return filtered_reviews.selectExpr("*", "length(text) AS text_len")


def filter_audit(reviews: DataFrame, min_score: float = HIGH_SCORE) -> DataFrame:
    """Count all reviews by ``outcome``: the first rule of :func:`filter_reviews` they fail, or ``kept``."""
    outcome = (
        F.when(F.isnull("score"), "no_score")
        .when(F.col("score") < min_score, "low_score")
        .when(F.isnull("text"), "no_text")
        .when(F.trim("text") == "", "blank_text")
        .when(F.expr("coalesce(title, '') = ''"), "no_title")
        .otherwise("kept")
    )
    return (
        reviews.groupBy(outcome.alias("outcome"))
        .agg(
            F.expr("count(*) AS n_reviews"),
            F.expr("count_if(user_id IS NULL) AS n_null_users"),
        )
        .withColumn("share", share_of_total("n_reviews"))
    )


def score_stats(filtered_reviews: DataFrame) -> DataFrame:
    """Compute the review count and the average, minimum and maximum text length per ``score``."""
    length_aggs = (
        F.expr(f"{agg_name}(text_len) AS {agg_name}_text_len")
        for agg_name in ("avg", "min", "max")
    )
    return filtered_reviews.groupBy("score").agg(
        F.expr("count(*) AS n_reviews"), *length_aggs
    )


def length_quantiles(
    filtered_reviews: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the review count and nearest-rank percentiles of text length per ``score``.

    Text length has low cardinality. Its histogram is exact and, unlike a sketch, is merged in parallel.
    """
    histogram = filtered_reviews.groupBy("score", "text_len").count()
    cumulative = histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY score ORDER BY text_len) AS covered",
        "sum(count) OVER (PARTITION BY score) AS n_reviews",
    )
    length_aggs = (
        F.expr(f"min(text_len) FILTER (WHERE 100 * covered >= {p} * n_reviews) AS p{p}")
        for p in percentiles
    )
    return cumulative.groupBy("score", "n_reviews").agg(*length_aggs)


def user_totals(filtered_reviews: DataFrame) -> DataFrame:
    """Compute the additive partial aggregates for :func:`user_stats`."""
    return filtered_reviews.groupBy("user_id").agg(
        F.expr("count(*) AS n_reviews"),
        F.expr("sum(score) AS score_sum"),
        F.expr("sum(text_len) AS text_len_sum"),
    )


def user_stats_from_totals(totals: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Build the final report from the output of :func:`user_totals`."""
    return totals.filter(F.col("n_reviews") >= min_reviews).selectExpr(
        "user_id",
        "n_reviews",
        "score_sum / n_reviews AS avg_score",
        "text_len_sum / n_reviews AS avg_text_len",
    )


def user_stats(filtered_reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Compute the review count, average score and average text length per user with at least ``min_reviews``."""
    return user_stats_from_totals(user_totals(filtered_reviews), min_reviews)


def join_books(filtered_reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Inner join reviews to books on exact ``title``, producing one row per match."""
    return lookup_join(filtered_reviews, books, ["title"])


def categories_by_title(books: DataFrame) -> DataFrame:
    """Count the book rows per non-empty ``title`` and ``categories`` as ``listings``.

    Weighting by ``listings`` gives the same totals as joining every book row, without the join fan-out.
    """
    return (
        books.filter("title != ''")
        .groupBy("title", "categories")
        .agg(F.expr("count(*) AS listings"))
    )


def aggregate_user_category_totals(
    filtered_reviews: DataFrame, books: DataFrame
) -> DataFrame:
    """Compute the additive partial aggregates for :func:`user_category_stats`."""
    joined = join_books(
        filtered_reviews.select("title", "user_id", "score", "price"),
        categories_by_title(books),
    )
    return joined.groupBy("user_id", "categories").agg(
        F.expr("sum(listings) AS n_reviews"),
        F.expr("sum(listings * score) AS score_sum"),
        F.expr("sum(if(price IS NULL, 0, listings)) AS n_prices"),
        F.expr("sum(listings * price) AS price_sum"),
    )


def user_category_stats_from_totals(
    totals: DataFrame, min_reviews: int = 2
) -> DataFrame:
    """Build the final report from the output of :func:`aggregate_user_category_totals`."""
    return totals.filter(F.col("n_reviews") >= min_reviews).selectExpr(
        "user_id",
        "categories",
        "n_reviews",
        "score_sum / n_reviews AS avg_score",
        "try_divide(price_sum, n_prices) AS avg_price",
    )


def user_category_stats(
    filtered_reviews: DataFrame, books: DataFrame, min_reviews: int = 2
) -> DataFrame:
    """Compute the joined review count, average score and average price per user and unsplit ``categories`` string.

    A review counts once for every book row matching its title. Null prices are ignored.
    """
    return user_category_stats_from_totals(
        aggregate_user_category_totals(filtered_reviews, books), min_reviews
    )


def approx_users_per_category(
    filtered_reviews: DataFrame, books: DataFrame
) -> DataFrame:
    """Compute the exact joined review count and the approximate distinct user count per ``categories``."""
    # Hash the ids first, because the sketch ignores empty strings.
    users = filtered_reviews.selectExpr(
        "title", "if(user_id IS NULL, NULL, xxhash64(user_id)) AS user"
    )
    return (
        join_books(users, categories_by_title(books))
        .groupBy("categories")
        .agg(
            F.expr("sum(listings) AS n_reviews"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user", _SKETCH_BITS)).alias(
                "n_users"
            ),
        )
    )


def book_join_audit(filtered_reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Report the titles whose reviews :func:`join_books` drops (``no_book``) or duplicates (``several_books``)."""
    return (
        filtered_reviews.selectExpr("title", "true AS review")
        .union(books.selectExpr("title", "false"))
        .groupBy("title")
        .agg(
            F.expr("count_if(review) AS n_reviews"),
            F.expr("count_if(NOT review) AS n_book_rows"),
        )
        .filter("n_reviews > 0 AND n_book_rows != 1")
        .selectExpr(
            "title",
            "if(n_book_rows = 0, 'no_book', 'several_books') AS issue",
            "n_reviews",
            "n_book_rows",
            "n_reviews * n_book_rows AS n_joined_rows",
        )
    )


def top_books_per_category(
    filtered_reviews: DataFrame, books: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` most reviewed titles in each category. Duplicate book rows do not inflate the counts."""
    title_stats = filtered_reviews.groupBy("title").agg(
        F.expr("count(*) AS n_reviews"), F.expr("avg(score) AS avg_score")
    )
    ranked = top_k(
        categories_by_title(books).join(title_stats, "title"),
        "n_reviews",
        "title",
        k,
        per=["categories"],
    )
    return ranked.select("categories", "title", "rank", "n_reviews", "avg_score")
