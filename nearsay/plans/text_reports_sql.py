"""DuckDB SQL equivalents of the review text reports."""

from nearsay.plans.shared_sql import TOKEN_CTES, entity_tags, pos_tags, sentiment_ctes
from nearsay.plans.text_sql import (
    ANNOTATION_CTES,
    SPELLING_CTES,
    ENTITY_MENTIONS,
    ENTITY_TAGS_WITHOUT_POS,
    POS_TAGS,
)

_POLARITY_COUNT_EXPRS = "count(*) FILTER (sentiment = 'positive') AS pos_count, count(*) FILTER (sentiment = 'negative') AS neg_count"

SENTIMENT_COUNT_EXPRS = "count(*) FILTER (sentiment = 'positive') AS n_positive, count(*) FILTER (sentiment = 'negative') AS n_negative"

TEXT_REPORTS = f"""
WITH RECURSIVE {ANNOTATION_CTES},
compared AS (
    SELECT entity, {_POLARITY_COUNT_EXPRS} FROM ner_mentions JOIN sentiments USING (review_id)
    WHERE sentiment IS NOT NULL AND NOT contains(entity, '''') GROUP BY entity),
classes AS (
    SELECT 'pos_' || sentiment AS report, pos, count(*) AS n FROM pos_tagged JOIN sentiments USING (review_id)
    WHERE sentiment IS NOT NULL GROUP BY ALL)
SELECT 'sentiment' AS report, coalesce(sentiment, '') AS item, count(*) AS n, NULL::BIGINT AS n_opposite
FROM sentiments GROUP BY sentiment
UNION ALL (SELECT 'entities_positive', entity, pos_count, neg_count FROM compared ORDER BY 3 DESC, 2 LIMIT 20)
UNION ALL (SELECT 'entities_negative', entity, neg_count, pos_count FROM compared ORDER BY 3 DESC, 2 LIMIT 20)
UNION ALL (SELECT *, NULL FROM classes QUALIFY row_number() OVER (PARTITION BY report ORDER BY n DESC, pos) <= 20)
"""

CLEANED_TEXT_REPORTS = rf"""
WITH RECURSIVE {SPELLING_CTES},
cleaned AS MATERIALIZED (
    SELECT review_id, sent_idx, regexp_replace(corrected, '\PL', '', 'g') AS token,
           (row_number() OVER (PARTITION BY review_id, sent_idx ORDER BY tok_idx) - 1)::INTEGER AS tok_idx
    FROM corrected WHERE regexp_matches(corrected, '\pL')),
passages AS (SELECT review_id, sent_idx, string_agg(token, ' ') AS text FROM cleaned GROUP BY ALL),
{sentiment_ctes("passages", "review_id, sent_idx")}, {pos_tags("cleaned")}, {entity_tags("ner_nopos")},
patterns AS (
    SELECT review_id, coalesce(string_agg(sentiment, ';' ORDER BY sent_idx), '') AS pattern
    FROM book_reviews LEFT JOIN sentiments USING (review_id) GROUP BY review_id)
SELECT 'sentiment' AS report, pattern AS item, count(*) AS n FROM patterns GROUP BY pattern
UNION ALL SELECT 'entity_tags', ner, count(*) FROM ner_nopos_tagged GROUP BY ner
UNION ALL SELECT 'pos_' || pattern, pos, count(*) FROM pos_tagged JOIN patterns USING (review_id)
WHERE pattern IN ('positive', 'negative') GROUP BY pattern, pos
"""

WHOLE_ANNOTATION_REPORTS = f"""
WITH RECURSIVE {ANNOTATION_CTES},
labels AS (SELECT review_id, coalesce(sentiment, '') AS sentiment FROM sentiments),
names AS (SELECT sentiment, entity FROM ner_mentions JOIN labels USING (review_id) WHERE NOT contains(entity, ''''))
SELECT 'sentiment' AS report, sentiment, NULL::VARCHAR AS item, count(*) AS n,
       NULL::BIGINT AS pos_count, NULL::BIGINT AS neg_count
FROM labels GROUP BY sentiment
UNION ALL SELECT 'entities', sentiment, entity, count(*), NULL, NULL FROM names GROUP BY sentiment, entity
UNION ALL SELECT 'comparison', NULL, entity, NULL, {_POLARITY_COUNT_EXPRS} FROM names WHERE sentiment <> '' GROUP BY entity
UNION ALL SELECT 'pos', sentiment, pos, count(*), NULL, NULL FROM pos_tagged JOIN labels USING (review_id)
WHERE sentiment <> '' GROUP BY sentiment, pos
"""

SENTIMENT_DISTRIBUTION = f"""
WITH {sentiment_ctes()}
SELECT sentiment, count(*) AS n_reviews, n_reviews / (SELECT count(*) FROM book_reviews) AS share
FROM sentiments GROUP BY sentiment
"""

SENTIMENT_BY_SCORE = f"""
WITH {sentiment_ctes()}
SELECT score, {SENTIMENT_COUNT_EXPRS}, count(*) - count(sentiment) AS n_unlabelled,
       n_positive / nullif(count(sentiment), 0) AS share_positive
FROM book_reviews JOIN sentiments USING (review_id) GROUP BY score
"""

CATEGORY_SENTIMENT = f"""
WITH {sentiment_ctes()}
SELECT categories, {SENTIMENT_COUNT_EXPRS}, n_positive / count(*) AS share_positive, avg(score) AS avg_score
FROM book_reviews JOIN sentiments USING (review_id)
JOIN (SELECT DISTINCT title, categories FROM book_details) USING (title)
WHERE sentiment IS NOT NULL AND title <> '' GROUP BY categories
"""

ENTITY_SENTIMENT_FREQUENCY = f"SELECT sentiment, entity, count(*) AS n_mentions FROM ({ENTITY_MENTIONS}) GROUP BY ALL"

ENTITY_COMPARISON = f"""
SELECT entity, {_POLARITY_COUNT_EXPRS} FROM ({ENTITY_MENTIONS}) WHERE sentiment IS NOT NULL GROUP BY entity
"""

POSITIVE_ENTITY_FREQUENCY = f"SELECT entity, pos_count AS n_mentions FROM ({ENTITY_COMPARISON}) WHERE pos_count > 0"

NEGATIVE_ENTITY_FREQUENCY = f"SELECT entity, neg_count AS n_mentions FROM ({ENTITY_COMPARISON}) WHERE neg_count > 0"

TOP_ENTITIES_BY_POLARITY = f"""
SELECT ranking,
       (row_number() OVER (PARTITION BY ranking ORDER BY if(ranking = 'positive', pos_count, neg_count) DESC, entity))
           ::INTEGER AS rank,
       entity, pos_count, neg_count
FROM (SELECT *, unnest(['positive', 'negative']) AS ranking FROM ({ENTITY_COMPARISON})) QUALIFY rank <= 20
"""

TOP_ENTITIES_PER_BOOK = f"""
SELECT title, entity, (row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, entity))::INTEGER AS rank,
       count(*) AS n_mentions, {_POLARITY_COUNT_EXPRS}
FROM ({ENTITY_MENTIONS}) JOIN book_reviews USING (review_id)
WHERE title <> '' GROUP BY title, entity QUALIFY rank <= 5
"""

POS_FREQUENCY_BY_POLARITY = f"""
WITH {TOKEN_CTES}, {sentiment_ctes()}, {pos_tags()}
SELECT sentiment, pos, count(*) AS n_tokens FROM pos_tagged JOIN sentiments USING (review_id)
WHERE sentiment IS NOT NULL GROUP BY ALL
"""

POS_SHARE_BY_RATING = f"""
WITH counts AS (
    SELECT pos, count(*) FILTER (score >= 4) AS n_high, count(*) FILTER (score <= 2) AS n_low
    FROM ({POS_TAGS}) JOIN book_reviews USING (review_id) WHERE score >= 4 OR score <= 2 GROUP BY pos)
SELECT *, n_high / nullif(sum(n_high) OVER (), 0) AS share_high, n_low / nullif(sum(n_low) OVER (), 0) AS share_low
FROM counts
"""

ENTITY_TAG_FREQUENCY = f"""
SELECT ner, count(*) AS n_tokens, count(DISTINCT review_id) AS n_reviews FROM ({ENTITY_TAGS_WITHOUT_POS}) GROUP BY ner
"""
