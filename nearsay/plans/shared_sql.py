"""Shared DuckDB SQL fragments, mostly CTEs for use in a ``WITH`` clause."""

REVIEW_FILTER = "score >= 4 AND title <> '' AND trim(text, ' ') <> ''"

TOKEN_KEY_COLUMNS = "review_id, sent_idx, tok_idx"

SENTENCE_CTES = r"""
cut AS (
    SELECT review_id, [trim(s, ' ') FOR s IN regexp_extract_all(text, '[^.!?\n]+[.!?]*') IF trim(s, ' ') <> ''] AS parts
    FROM book_reviews),
sentences AS (
    SELECT review_id, (generate_subscripts(parts, 1) - 1)::INTEGER AS sent_idx, unnest(parts) AS sentence FROM cut)"""

_TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{N}]+(?:[''’-][\p{L}\p{M}\p{N}]+)*|[^\p{L}\p{M}\p{N}\p{Z}\t\n\r]"
)

TOKEN_CTES = f"""{SENTENCE_CTES},
tokens AS MATERIALIZED (
    SELECT review_id, sent_idx, (generate_subscripts(parts, 1) - 1)::INTEGER AS tok_idx, unnest(parts) AS token
    FROM (SELECT *, regexp_extract_all(sentence, '{_TOKEN_PATTERN}') AS parts FROM sentences))"""


def parse_double_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite double, yielding null otherwise."""
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def sentiment_ctes(
    source: str = "book_reviews", keys: str = "review_id", text_column: str = "text"
) -> str:
    """Build the CTEs for ``sentiments``: the distinct word count, evidence score and sentiment label of each text."""
    return rf"""
words AS (SELECT DISTINCT {keys}, lower(unnest(regexp_extract_all({text_column}, '\pL+'))) AS word FROM {source}),
sentiments AS (
    SELECT {keys}, count(word)::INTEGER AS n_words,
           if(n_words > 0, coalesce(sum(weight), 0), NULL)::BIGINT AS evidence,
           CASE WHEN evidence >= 0 THEN 'positive' WHEN evidence < 0 THEN 'negative' END AS sentiment
    FROM {source} LEFT JOIN words USING ({keys}) LEFT JOIN sentiment_weights USING (word)
    GROUP BY {keys})"""


def pos_tags(tokens: str = "tokens") -> str:
    """Build the CTEs ``described`` (token features) and ``pos_tagged`` (highest-scoring POS tag per token)."""
    return rf"""
described AS MATERIALIZED (
    SELECT {TOKEN_KEY_COLUMNS}, token,
           CASE WHEN regexp_matches(token, '^\p{{Lu}}') THEN 'cap' WHEN regexp_matches(token, '^\pL') THEN 'lower'
                WHEN regexp_matches(token, '^\p{{Nd}}') THEN 'digit' ELSE 'punct' END AS shape,
           ['bias', 'word=' || w, 'suf2=' || right(w, 2), 'suf3=' || right(w, 3), 'shape=' || shape,
            'prev=' || lag(w, 1, '<s>') OVER sentence, 'next=' || lead(w, 1, '</s>') OVER sentence] AS features
    FROM (SELECT *, lower(token) AS w FROM {tokens})
    WINDOW sentence AS (PARTITION BY review_id, sent_idx ORDER BY tok_idx)),
pos_scores AS (
    SELECT {TOKEN_KEY_COLUMNS}, token, tag, sum(weight) AS score
    FROM (SELECT {TOKEN_KEY_COLUMNS}, token, unnest(features) AS feature FROM described) JOIN ({_model_weights_sql("pos")}) USING (feature)
    GROUP BY ALL),
pos_tagged AS MATERIALIZED (SELECT {TOKEN_KEY_COLUMNS}, token, arg_min(tag, (-score, tag)) AS pos FROM pos_scores GROUP BY ALL)"""


def entity_tags(model: str) -> str:
    """Build the CTEs for ``<model>_tagged`` using Viterbi decoding. They must follow :func:`pos_tags`."""
    pos, source = (
        ("pos", f"described JOIN pos_tagged USING ({TOKEN_KEY_COLUMNS})")
        if model == "ner"
        else ("NULL", "described")
    )
    return f"""
{model}_weights AS MATERIALIZED (
    {_model_weights_sql(model)}
    UNION ALL
    SELECT 'word=' || word, tag, sum(weight)::BIGINT
    FROM (SELECT word, 'vec=' || (generate_subscripts(vector, 1) - 1) AS feature, unnest(vector) AS v FROM word_vectors)
    JOIN tag_weights USING (feature) WHERE v > 0 AND model = '{model}' GROUP BY ALL),
{model}_scores AS MATERIALIZED (
    SELECT {TOKEN_KEY_COLUMNS}, tag, sum(weight)::BIGINT AS score
    FROM (
        SELECT {TOKEN_KEY_COLUMNS},
               unnest(features || [if(shape = 'cap' AND tok_idx > 0, 'midcap', NULL), 'pos=' || {pos}]) AS feature
        FROM {source})
    JOIN {model}_weights USING (feature) GROUP BY ALL),
{model}_paths({TOKEN_KEY_COLUMNS}, tag, total, path) AS (
    SELECT review_id, sent_idx, -1, '<s>', 0::BIGINT, '' FROM described WHERE tok_idx = 0
    UNION ALL
    SELECT {TOKEN_KEY_COLUMNS}, tag, -best.cost, best.path || tag || chr(1)
    FROM (
        SELECT s.review_id, s.sent_idx, s.tok_idx, s.tag,
               min({{cost: -(p.total + s.score + coalesce(t.weight, 0)), path: p.path}}) AS best
        FROM {model}_paths p
        JOIN {model}_scores s ON s.review_id = p.review_id AND s.sent_idx = p.sent_idx AND s.tok_idx = p.tok_idx + 1
        LEFT JOIN tag_weights t ON t.model = '{model}' AND t.feature = 'from=' || p.tag AND t.tag = s.tag
        GROUP BY ALL)),
{model}_best AS (
    SELECT review_id, sent_idx, string_split(arg_min(path, (-tok_idx, -total, path)), chr(1)) AS tags
    FROM {model}_paths GROUP BY ALL),
{model}_tagged AS MATERIALIZED (
    SELECT {TOKEN_KEY_COLUMNS}, token, tags[tok_idx + 1] AS ner FROM described JOIN {model}_best USING (review_id, sent_idx))"""


def mention_ctes(prefix: str) -> str:
    """Build the CTEs for ``<prefix>_mentions``, extracting entity mentions from the BIO tags in ``<prefix>_tagged``."""
    window = "PARTITION BY review_id, sent_idx ORDER BY tok_idx"
    return f"""
{prefix}_starts AS (
    SELECT *, ner[3:] AS label,
           ner LIKE 'B-%' OR lag(ner, 1, 'O') OVER ({window}) NOT IN ('B-' || label, 'I-' || label) AS starts
    FROM {prefix}_tagged),
{prefix}_mentions AS (
    SELECT review_id, sent_idx, min(tok_idx) AS begin_idx, max(tok_idx) AS end_idx, label,
           string_agg(token, ' ' ORDER BY tok_idx) AS entity
    FROM (SELECT *, sum(starts::INTEGER) OVER ({window}) AS number FROM {prefix}_starts WHERE ner[:2] IN ('B-', 'I-'))
    GROUP BY review_id, sent_idx, number, label)"""


def _model_weights_sql(model: str) -> str:
    """Build SQL that selects a model's weights, adding a zero bias per tag so that every tag is scored."""
    from_clause = f"FROM tag_weights WHERE model = '{model}'"
    return f"SELECT feature, tag, weight {from_clause} UNION ALL SELECT DISTINCT 'bias', tag, 0 {from_clause}"
