"""DuckDB SQL equivalents of the closed-form model fits and the tagger evaluations."""

from nearsay.plans.shared_sql import TOKEN_CTES, entity_tags, mention_ctes, pos_tags
from nearsay.plans.text_sql import GOLD_TAG_CTES

WORD_STATISTICS = r"""
WITH words AS (
    SELECT DISTINCT review_id, score >= 4 AS liked, lower(unnest(regexp_extract_all(text, '\pL+'))) AS word
    FROM book_reviews WHERE score >= 4 OR score <= 2),
counts AS (
    SELECT word, count(*) FILTER (liked) AS n_pos, count(*) FILTER (NOT liked) AS n_neg, count(*) AS m,
           (SELECT count(DISTINCT review_id) FROM words WHERE liked)::HUGEINT AS p,
           (SELECT count(DISTINCT review_id) FROM words WHERE NOT liked)::HUGEINT AS n
    FROM words GROUP BY word)
SELECT word, n_pos, n_neg, ln((n_pos + 1) / (p + 2)) - ln((n_neg + 1) / (n + 2)) AS weight,
       coalesce((p + n) * pow(n_pos * n - n_neg * p, 2) / nullif(p * n * m * (p + n - m), 0), 0) AS chi2,
       chi2 >= 6.635 AS selected
FROM counts
"""

FREQUENT_WORDS = rf"""
WITH {TOKEN_CTES}
SELECT lower(token) AS word, count(*) AS freq FROM tokens WHERE regexp_full_match(token, '\pL+')
GROUP BY word HAVING freq >= 5
"""

ENTITY_TRANSITIONS = f"""
WITH {GOLD_TAG_CTES},
steps AS (
    SELECT review_id, lag(ner, 1, '<s>') OVER (PARTITION BY review_id ORDER BY tok_idx) AS prev_tag, ner AS tag
    FROM gold_tagged),
possible AS (
    SELECT prev_tag, unnest((SELECT list(DISTINCT tag) FROM steps)) AS tag
    FROM (SELECT tag AS prev_tag FROM steps UNION SELECT '<s>')),
counts AS (SELECT prev_tag, tag, count(review_id) AS n FROM possible LEFT JOIN steps USING (prev_tag, tag) GROUP BY ALL)
SELECT *, ln((n + 1) / (sum(n) OVER origin + count(*) OVER origin)) AS weight
FROM counts WINDOW origin AS (PARTITION BY prev_tag)
"""

ENTITY_MODEL_SCORES = f"""
WITH RECURSIVE {GOLD_TAG_CTES}, {pos_tags("gold_tagged")}, {entity_tags("ner")}, {entity_tags("ner_nopos")},
{mention_ctes("gold")}, {mention_ctes("ner")}, {mention_ctes("ner_nopos")},
gold AS (SELECT *, unnest(['ner', 'ner_nopos']) AS model FROM gold_mentions),
predicted AS (SELECT *, 'ner' AS model FROM ner_mentions UNION ALL SELECT *, 'ner_nopos' FROM ner_nopos_mentions)
SELECT model, label, count(g.entity) AS n_gold, count(p.entity) AS n_predicted,
       count(g.entity || p.entity) AS n_correct, 2 * n_correct / (n_gold + n_predicted) AS f1
FROM gold g FULL JOIN predicted p USING (model, review_id, begin_idx, end_idx, label) GROUP BY model, label
"""

POS_MODEL_SCORES = f"""
WITH labelled AS (
    SELECT sentence_id AS review_id, 0 AS sent_idx, generate_subscripts(tokens, 1) - 1 AS tok_idx,
           unnest(tokens) AS token, unnest(pos_tags) AS gold
    FROM tagged_sentences
    WHERE len(tokens) = len(pos_tags) AND list_count(tokens || pos_tags) = 2 * len(tokens)
      AND NOT list_contains(tokens, '')),
{pos_tags("labelled")},
sides AS (
    SELECT gold, pos AS predicted, unnest(list_distinct([gold, pos])) AS tag
    FROM labelled JOIN pos_tagged USING (review_id, tok_idx))
SELECT tag AS pos, count(*) FILTER (gold = tag) AS n_gold, count(*) FILTER (predicted = tag) AS n_predicted,
       count(*) FILTER (gold = predicted) AS n_correct, 2 * n_correct / (n_gold + n_predicted) AS f1
FROM sides GROUP BY tag
"""
