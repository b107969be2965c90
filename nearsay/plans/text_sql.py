"""DuckDB SQL equivalents of the text annotation queries, operating on one row per token."""

from nearsay.plans.shared_sql import (
    TOKEN_KEY_COLUMNS,
    SENTENCE_CTES,
    TOKEN_CTES,
    entity_tags,
    mention_ctes,
    pos_tags,
    sentiment_ctes,
)

# Brute-force search: compare each unknown word against the entire dictionary.
SPELLING_CTES = rf"""{TOKEN_CTES},
unknown AS MATERIALIZED (
    SELECT DISTINCT token FROM tokens
    WHERE regexp_full_match(token, '\pL+') AND lower(token) NOT IN (SELECT word FROM spelling_words)),
candidates AS MATERIALIZED (
    SELECT token, lower(token) AS w, word, freq FROM unknown JOIN spelling_words
    ON abs(length(token) - length(word)) <= 1 AND (length(token) = 1 OR left(lower(token), 1) = left(word, 1)
                                                   OR right(lower(token), 1) = right(word, 1))),
fixes AS (
    SELECT token, arg_min(word, (-freq, word)) AS fix FROM candidates
    WHERE CASE WHEN strlen(w || word) = length(w || word) THEN levenshtein(w, word) = 1
               ELSE list_bool_or([w[:i] = word[:i] AND (w[i + 2:] IN (word[i + 1:], word[i + 2:])
                                                        OR w[i + 1:] = word[i + 2:]) FOR i IN range(length(w) + 1)]) END
    GROUP BY token),
corrected AS (SELECT {TOKEN_KEY_COLUMNS}, token, coalesce(fix, token) AS corrected FROM tokens LEFT JOIN fixes USING (token))"""

ANNOTATION_CTES = f"{TOKEN_CTES}, {sentiment_ctes()}, {pos_tags()}, {entity_tags('ner')}, {mention_ctes('ner')}"

# Labelled sentences with valid tokens and gold NER tags, with sentence_id aliased as review_id.
GOLD_TAG_CTES = """
gold_tagged AS MATERIALIZED (
    SELECT sentence_id AS review_id, 0 AS sent_idx, (generate_subscripts(tokens, 1) - 1)::INTEGER AS tok_idx,
           unnest(tokens) AS token, unnest(entity_tags) AS ner
    FROM tagged_sentences
    WHERE len(tokens) = len(entity_tags) AND list_count(tokens || entity_tags) = 2 * len(tokens)
      AND NOT list_contains(tokens, ''))"""

FIRST_DOCUMENTS = "SELECT review_id AS doc_id, coalesce(text, '') AS text FROM book_reviews ORDER BY 1 LIMIT 50000"

REVIEW_SENTENCES = f"WITH {SENTENCE_CTES} FROM sentences"

REVIEW_TOKENS = f"WITH {TOKEN_CTES} FROM tokens"

NORMALIZED_TOKENS = rf"""
WITH {TOKEN_CTES} SELECT *, regexp_replace(token, '\PL', '', 'g') AS normalized FROM tokens WHERE normalized <> ''
"""

SPELLING_CORRECTIONS = f"WITH {SPELLING_CTES} FROM corrected"

TOKEN_VECTORS = f"""
WITH {TOKEN_CTES}
SELECT {TOKEN_KEY_COLUMNS}, token, word IS NOT NULL AS known, coalesce(vector, repeat([0::FLOAT], 100)) AS vector
FROM tokens LEFT JOIN word_vectors ON word = lower(token)
"""

WORDS_WITHOUT_VECTORS = f"""
WITH {TOKEN_CTES}
SELECT lower(token) AS word, count(*) AS n_tokens, count(DISTINCT review_id) AS n_reviews,
       n_tokens / (SELECT count(*) FROM tokens) AS share
FROM tokens WHERE lower(token) NOT IN (SELECT word FROM word_vectors) GROUP BY 1
"""

REVIEW_SENTIMENT = f"WITH {sentiment_ctes()} FROM sentiments"

_SENTENCE_SENTIMENTS = sentiment_ctes("sentences", "review_id, sent_idx", "sentence")

SENTENCE_SENTIMENT = f"WITH {SENTENCE_CTES}, {_SENTENCE_SENTIMENTS} SELECT * EXCLUDE (n_words) FROM sentiments"

POS_TAGS = f"WITH {TOKEN_CTES}, {pos_tags()} FROM pos_tagged"

ENTITY_TAGS = (
    f"WITH RECURSIVE {TOKEN_CTES}, {pos_tags()}, {entity_tags('ner')} FROM ner_tagged"
)

ENTITY_TAGS_WITHOUT_POS = f"WITH RECURSIVE {TOKEN_CTES}, {pos_tags()}, {entity_tags('ner_nopos')} FROM ner_nopos_tagged"

HAND_TAGGED_MENTIONS = f"""
WITH {GOLD_TAG_CTES}, {mention_ctes("gold")}
SELECT review_id AS sentence_id, begin_idx, end_idx, label, entity FROM gold_mentions
"""

ENTITY_MENTIONS = f"""
WITH RECURSIVE {ANNOTATION_CTES}
SELECT m.*, sentiment FROM ner_mentions m JOIN sentiments USING (review_id) WHERE NOT contains(entity, '''')
"""

ANNOTATED_REVIEWS = f"""
WITH RECURSIVE {ANNOTATION_CTES},
names AS (SELECT review_id, list(entity ORDER BY sent_idx, begin_idx) AS entities FROM ner_mentions GROUP BY ALL),
classes AS (SELECT review_id, list(pos ORDER BY sent_idx, tok_idx) AS tags FROM pos_tagged GROUP BY ALL)
SELECT review_id, coalesce(len(parts), 0)::INTEGER AS n_sentences,
       if(sentiment IS NULL, [], [sentiment]) AS sentiment_result, coalesce(entities, []) AS entities_result,
       coalesce(tags, []) AS pos_result
FROM cut JOIN sentiments USING (review_id) LEFT JOIN names USING (review_id) LEFT JOIN classes USING (review_id)
"""

ANNOTATED_REVIEW_STRINGS = f"""
WITH RECURSIVE {TOKEN_CTES}, {_SENTENCE_SENTIMENTS}, {pos_tags()}, {entity_tags("ner_nopos")},
labels AS (SELECT review_id, string_agg(sentiment, ';' ORDER BY sent_idx) AS joined FROM sentiments GROUP BY ALL),
tags AS (
    SELECT review_id, string_agg(ner, ';' ORDER BY sent_idx, tok_idx) AS ner,
           string_agg(pos, ';' ORDER BY sent_idx, tok_idx) AS pos
    FROM ner_nopos_tagged JOIN pos_tagged USING ({TOKEN_KEY_COLUMNS}) GROUP BY review_id)
SELECT review_id, coalesce(joined, '') AS sentiment_result, coalesce(ner, '') AS ner_result,
       coalesce(pos, '') AS pos_result
FROM book_reviews LEFT JOIN labels USING (review_id) LEFT JOIN tags USING (review_id)
"""
