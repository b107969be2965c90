"""The review statistics in DuckDB SQL. They join row by row, where the queries weight by listings."""

from nearsay.plans.shared_sql import REVIEW_FILTER

QUALIFYING_REVIEWS = f"""
SELECT review_id, title, price, user_id, score, text, length(text)::INTEGER AS text_len
FROM book_reviews WHERE {REVIEW_FILTER}
"""

_QUALIFYING_REVIEWS_CTE = f"WITH kept AS ({QUALIFYING_REVIEWS})"

EXPORTED_REVIEWS = f"{_QUALIFYING_REVIEWS_CTE} SELECT review_id, title, price, nullif(user_id, '') AS user_id, score, text FROM kept"

FILTER_AUDIT = """
SELECT CASE WHEN score IS NULL THEN 'no_score' WHEN score < 4 THEN 'low_score' WHEN text IS NULL THEN 'no_text'
            WHEN trim(text, ' ') = '' THEN 'blank_text' WHEN title IS NULL OR title = '' THEN 'no_title'
            ELSE 'kept' END AS outcome,
       count(*) AS n_reviews, count(*) - count(user_id) AS n_null_users,
       n_reviews / (SELECT count(*) FROM book_reviews) AS share
FROM book_reviews GROUP BY outcome
"""

SCORE_STATS = f"""{_QUALIFYING_REVIEWS_CTE}
SELECT score, count(*) AS n_reviews, avg(text_len) AS avg_text_len, min(text_len) AS min_text_len,
       max(text_len) AS max_text_len
FROM kept GROUP BY score
"""

SORTED_TEXT_LENGTHS = f"{_QUALIFYING_REVIEWS_CTE} SELECT score, list(text_len ORDER BY text_len) AS lengths FROM kept GROUP BY score"

USER_STATS = f"""{_QUALIFYING_REVIEWS_CTE}
SELECT user_id, count(*) AS n_reviews, avg(score) AS avg_score, avg(text_len) AS avg_text_len
FROM kept GROUP BY user_id HAVING n_reviews >= 3
"""

REVIEWS_WITH_BOOKS = f"""{_QUALIFYING_REVIEWS_CTE}
SELECT review_id, title, user_id, score, price, authors, published, categories FROM kept JOIN book_details USING (title)
"""

USER_CATEGORY_STATS = f"""
SELECT user_id, categories, count(*) AS n_reviews, avg(score) AS avg_score, avg(price) AS avg_price
FROM ({REVIEWS_WITH_BOOKS}) GROUP BY ALL HAVING n_reviews >= 2
"""

USERS_PER_CATEGORY = f"""
SELECT categories, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users FROM ({REVIEWS_WITH_BOOKS}) GROUP BY ALL
"""

BOOK_JOIN_AUDIT = f"""{_QUALIFYING_REVIEWS_CTE},
titles AS (
    SELECT title, count(*) AS n_reviews, (SELECT count(*) FROM book_details b WHERE b.title = k.title) AS n_book_rows
    FROM kept k GROUP BY title)
SELECT title, if(n_book_rows = 0, 'no_book', 'several_books') AS issue, n_reviews, n_book_rows,
       n_reviews * n_book_rows AS n_joined_rows
FROM titles WHERE n_book_rows <> 1
"""

TOP_BOOKS_PER_CATEGORY = f"""{_QUALIFYING_REVIEWS_CTE}
SELECT categories, title, (row_number() OVER (PARTITION BY categories ORDER BY count(*) DESC, title))::INTEGER AS rank,
       count(*) AS n_reviews, avg(score) AS avg_score
FROM kept JOIN (SELECT DISTINCT title, categories FROM book_details) USING (title)
GROUP BY categories, title QUALIFY rank <= 20
"""
