"""DuckDB reference SQL for the final state of streaming queries that have no batch equivalent."""

from nearsay.plans.shared_sql import sentiment_ctes
from nearsay.plans.text_reports_sql import SENTIMENT_COUNT_EXPRS
from nearsay.plans.text_sql import ANNOTATED_REVIEWS

MONTHLY_SENTIMENT = f"""
WITH {sentiment_ctes()}
SELECT date_trunc('month', reviewed_at)::DATE AS month, {SENTIMENT_COUNT_EXPRS}, count(*) - count(sentiment) AS n_unlabelled
FROM book_reviews JOIN sentiments USING (review_id) GROUP BY month
"""

JOINED_ANNOTATIONS = f"""
SELECT review_id, coalesce(array_to_string(sentiment_result, ';'), '') AS sentiment_result,
       coalesce(array_to_string(entities_result, ';'), '') AS entities_result,
       coalesce(array_to_string(pos_result, ';'), '') AS pos_result
FROM ({ANNOTATED_REVIEWS})
"""
