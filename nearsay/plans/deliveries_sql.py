"""DuckDB reference SQL for the CSV ingestion queries."""

from nearsay.plans.shared_sql import REVIEW_FILTER, parse_double_sql

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'

_FIELD_VALUES_EXPR = f"""[nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
    FOR raw IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)]"""

_INTEGER_EXPR = "CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN TRY_CAST(value AS BIGINT) END"

_INFERRED_TYPE_EXPR = """CASE count(value) WHEN 0 THEN 'string' WHEN count(TRY_CAST(whole AS INTEGER)) THEN 'int'
    WHEN count(whole) THEN 'bigint' WHEN count(number) THEN 'double' ELSE 'string' END"""

_HEADERS_CTE = """
headers(kind, header) AS (
    VALUES ('reviews', 'Title,Price,User_id,review/score,review/time,review/text'),
           ('books', 'Title,authors,publishedDate,categories'))"""


def _validation_ctes(records: str) -> str:
    """Build the CTEs ``checked`` (each record's fields ``f`` and validation outcome) and ``good`` (valid records)."""
    return f"""{_HEADERS_CTE},
checked AS (
    SELECT *, string_split(header, ',') AS names,
           {_FIELD_VALUES_EXPR} AS f,
           CASE WHEN line_no <= 1 THEN NULL
                WHEN NOT regexp_full_match(line || ',', '(({_FIELD_PATTERN}),)+') THEN 'bad_quoting'
                WHEN len(f) <> len(names) THEN 'wrong_width' ELSE 'good' END AS outcome
    FROM {records} JOIN headers USING (kind)),
good AS (FROM checked WHERE outcome = 'good')"""


_TYPED_CTES = f"""{_validation_ctes("review_csv_lines")},
reviews AS (
    SELECT line_id, f[1] AS title, {parse_double_sql("f[2]")} AS price, f[3] AS user_id,
           {parse_double_sql("f[4]")} AS score,
           CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]{{1,18}}') THEN f[5]::BIGINT END AS review_time, f[6] AS text
    FROM good WHERE kind = 'reviews'),
books AS (
    SELECT line_id, f[1] AS title, f[2] AS authors, f[3] AS published, f[4] AS categories
    FROM good WHERE kind = 'books')"""

TYPED_REVIEWS = f"WITH {_TYPED_CTES} FROM reviews"

REVIEW_STATISTICS = f"""
WITH {_TYPED_CTES},
kept AS (SELECT *, length(text)::INTEGER AS text_len FROM reviews WHERE {REVIEW_FILTER}),
reports AS (
    SELECT 'score' AS report, score, count(*) AS n_reviews, avg(text_len) AS avg_text_len,
           min(text_len) AS min_text_len, max(text_len) AS max_text_len
    FROM kept GROUP BY score
    UNION ALL BY NAME
    SELECT 'user' AS report, user_id, count(*) AS n_reviews, avg(score) AS avg_score, avg(text_len) AS avg_text_len
    FROM kept GROUP BY user_id HAVING n_reviews >= 3
    UNION ALL BY NAME
    SELECT 'user_category' AS report, user_id, categories, count(*) AS n_reviews, avg(score) AS avg_score,
           avg(price) AS avg_price
    FROM kept JOIN books USING (title) GROUP BY user_id, categories HAVING n_reviews >= 2)
SELECT report, score, user_id, categories, n_reviews, avg_score, avg_text_len, min_text_len, max_text_len, avg_price
FROM reports
"""

MULTILINE_REVIEW_TEXTS = f"""
WITH counted AS (
    SELECT *, sum(len(string_split(line, '"')) - 1) OVER (PARTITION BY file_name ORDER BY line_no) % 2 = 0 AS ends
    FROM review_csv_lines WHERE kind = 'reviews' AND line_no > 1),
ended AS (
    SELECT *, min(line_no) FILTER (ends) OVER (PARTITION BY file_name ORDER BY line_no DESC) AS last_no FROM counted),
records AS (
    SELECT kind, file_name, min(line_no) AS line_no, count(*)::INTEGER AS n_lines,
           string_agg(line, chr(10) ORDER BY line_no) AS line
    FROM ended WHERE last_no IS NOT NULL GROUP BY kind, file_name, last_no),
{_validation_ctes("records")}
SELECT file_name, line_no, n_lines, f[1] AS title, f[4] AS score, f[6] AS text FROM good
"""

FILE_VALIDATION = f"""
WITH {_TYPED_CTES}
SELECT kind, file_name, bool_or(line_no = 1 AND line = header) AS header_ok, count(outcome) AS n_lines,
       count(*) FILTER (outcome = 'good') AS n_good, count(*) FILTER (outcome = 'bad_quoting') AS n_bad_quoting,
       count(*) FILTER (outcome = 'wrong_width') AS n_wrong_width
FROM checked GROUP BY ALL
"""

COLUMN_TYPES = f"""
WITH {_TYPED_CTES},
fields AS (
    SELECT kind, (generate_subscripts(f, 1) - 1)::INTEGER AS position, unnest(names) AS column_name, unnest(f) AS value
    FROM good),
numbers AS (
    SELECT *, {parse_double_sql("value")} AS number, {_INTEGER_EXPR} AS whole FROM fields)
SELECT kind, position, column_name, {_INFERRED_TYPE_EXPR} AS inferred_type,
       count(value) AS n_values, count(*) - count(value) AS n_null
FROM numbers GROUP BY kind, position, column_name
"""

MERGED_BOOKS = f"""
WITH {_TYPED_CTES},
winners AS (FROM books WHERE title IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY title))
SELECT *, 'kept' AS change FROM book_details ANTI JOIN winners USING (title)
UNION ALL
SELECT * EXCLUDE (line_id), if(title IN (SELECT title FROM book_details), 'updated', 'inserted') FROM winners
"""

JOINED_CELLS = f"""
WITH split AS (
    SELECT *, {_FIELD_VALUES_EXPR} AS f FROM review_csv_lines WHERE regexp_full_match(line || ',', '(({_FIELD_PATTERN}),)+')),
headed AS (SELECT kind, file_name FROM review_csv_lines WHERE line_no = 1 GROUP BY ALL HAVING count(*) = 1),
headers AS (
    SELECT kind, file_name, f AS names FROM split JOIN headed USING (kind, file_name)
    WHERE line_no = 1 AND len(list_distinct(f)) = len(f)),
good AS (
    SELECT kind, line_id, map(names, f) AS fields FROM split JOIN headers USING (kind, file_name)
    WHERE line_no > 1 AND len(f) = len(names)),
cells AS (
    SELECT kind, line_id, column_name, fields[column_name] AS value, {parse_double_sql("value")} AS number,
           {_INTEGER_EXPR} AS whole
    FROM good JOIN (SELECT DISTINCT kind, unnest(names) AS column_name FROM headers) USING (kind)),
types AS (SELECT kind, column_name, {_INFERRED_TYPE_EXPR} AS inferred_type FROM cells GROUP BY kind, column_name),
pairs AS (
    SELECT r.line_id AS review_line_id, b.line_id AS book_line_id, unnest([r.line_id, b.line_id]) AS line_id
    FROM good r JOIN good b ON r.fields['Title'] = b.fields['Title']
    WHERE r.kind = 'reviews' AND b.kind = 'books' AND trim(r.fields['review/text'], ' ') <> ''
      AND {parse_double_sql("r.fields['review/score']")} >= 4)
SELECT review_line_id, book_line_id, kind, column_name, inferred_type,
       if(inferred_type IN ('int', 'bigint'), whole, NULL) AS int_value,
       if(inferred_type = 'double', number, NULL) AS double_value,
       if(inferred_type = 'string', value, NULL) AS text_value
FROM pairs JOIN cells USING (line_id) JOIN types USING (kind, column_name)
WHERE kind = 'reviews' OR column_name <> 'Title'
"""
