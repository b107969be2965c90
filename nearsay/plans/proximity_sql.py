"""DuckDB reference SQL for the proximity queries. Compares all pairs, independently of the grid index."""

from nearsay.plans.shared_sql import parse_double_sql

_SQUARED_DISTANCE = "((p.x - a.x) * (p.x - a.x) + (p.y - a.y) * (p.y - a.y))"

_PARSED_LINES_CTES = f"""
split AS (SELECT line_id, kind, string_split(line, ',') AS f FROM people_lines),
checked AS (
    SELECT *, {parse_double_sql("f[2]")} AS x, {parse_double_sql("f[3]")} AS y,
           CASE WHEN len(f) < if(kind = 'handshake', 7, 6) THEN 'too_few_fields'
                WHEN x IS NULL OR y IS NULL THEN 'bad_coordinate' END AS problem
    FROM split),
good AS MATERIALIZED (
    SELECT line_id, kind, f[1] AS id, x, y, f[4] AS name, f[5] AS age, f[6] AS email,
           if(kind = 'handshake', f[7], NULL) AS handshake
    FROM checked WHERE problem IS NULL)"""

_PAIRS_CTES = f"""
persons AS (SELECT * FROM people WHERE isfinite(x) AND isfinite(y)),
anchors AS (SELECT * FROM connected_people WHERE isfinite(x) AND isfinite(y)),
pairs AS (
    SELECT p.person_id, a.person_id AS anchor_id, {_SQUARED_DISTANCE} AS squared
    FROM persons p JOIN anchors a ON p.person_id <> a.person_id AND {_SQUARED_DISTANCE} <= 36)"""

PROXIMITY_PAIRS = f"""
WITH {_PARSED_LINES_CTES}
SELECT p.id, p.x, p.y, p.name, p.age, p.email, a.id AS anchor_id, a.x AS anchor_x, a.y AS anchor_y,
       a.name AS anchor_name, a.age AS anchor_age, a.email AS anchor_email
FROM good p JOIN good a ON p.id <> a.id AND {_SQUARED_DISTANCE} <= 36
WHERE p.kind = 'people' AND a.kind = 'connected'
"""

NEAR_CONNECTED = f"SELECT DISTINCT id FROM ({PROXIMITY_PAIRS})"

HANDSHAKE_COUNTS = f"""
WITH {_PARSED_LINES_CTES}
SELECT a.id AS anchor_id, count(*) AS n_neighbors
FROM good p JOIN good a ON p.id <> a.id AND {_SQUARED_DISTANCE} <= 36
WHERE p.kind = 'handshake' AND a.handshake = 'yes'
GROUP BY a.id
"""

PEOPLE_FILE_LOAD = f"""
WITH {_PARSED_LINES_CTES}
SELECT c.line_id, c.kind, g.id, g.x, g.y, g.name,
       CASE WHEN regexp_full_match(g.age, '[0-9]{{1,3}}') THEN g.age::INTEGER END AS age,
       g.email, g.handshake, c.problem
FROM checked c LEFT JOIN good g USING (line_id)
"""

PEOPLE_FILES_CONSISTENCY = f"""
WITH {_PARSED_LINES_CTES},
p AS (SELECT id FROM good WHERE kind = 'people'),
c AS (SELECT id FROM good WHERE kind = 'connected'),
h AS (SELECT id FROM good WHERE kind = 'handshake'),
flagged AS (SELECT id FROM good WHERE handshake = 'yes')
SELECT id, 'connected_not_in_people' AS issue FROM (FROM c EXCEPT FROM p)
UNION ALL SELECT id, 'missing_from_handshake' FROM (FROM p EXCEPT FROM h)
UNION ALL SELECT id, 'handshake_not_in_people' FROM (FROM h EXCEPT FROM p)
UNION ALL SELECT id, 'connected_not_flagged' FROM (FROM c EXCEPT FROM flagged)
UNION ALL SELECT id, 'flagged_not_connected' FROM (FROM flagged EXCEPT FROM c)
UNION ALL SELECT id, 'several_positions' FROM good GROUP BY id HAVING count(DISTINCT (x, y)) > 1
"""

FLAG_CONNECTED_PEOPLE = """
SELECT *, if(person_id IN (SELECT person_id FROM connected_people), 'yes', 'no') AS handshake FROM people
"""

NEAR_PEOPLE = f"WITH {_PAIRS_CTES} SELECT DISTINCT person_id FROM pairs"

NEIGHBOR_COUNTS = f"WITH {_PAIRS_CTES} SELECT anchor_id, count(*) AS n_neighbors FROM pairs GROUP BY anchor_id"

NEAREST_CONNECTED = f"""
WITH {_PAIRS_CTES}
SELECT person_id, first(anchor_id ORDER BY squared, anchor_id) AS anchor_id, sqrt(min(squared)) AS distance,
       count(DISTINCT anchor_id) AS n_anchors
FROM pairs GROUP BY person_id
"""

PEOPLE_OUT_OF_REACH = f"""
WITH {_PAIRS_CTES}
SELECT DISTINCT person_id, person_id IN (SELECT person_id FROM persons) AS has_position,
       person_id IN (SELECT person_id FROM connected_people) AS is_connected
FROM people WHERE person_id NOT IN (SELECT person_id FROM pairs)
"""

NEIGHBOR_COUNTS_BY_RADIUS = f"""
WITH {_PAIRS_CTES},
wide AS (
    SELECT a.person_id AS anchor_id, {_SQUARED_DISTANCE} AS squared, unnest([0, 3, 6, 12, 24]) AS radius
    FROM persons p JOIN anchors a ON p.person_id <> a.person_id AND {_SQUARED_DISTANCE} <= 576)
SELECT anchor_id, radius, count(*) AS n_neighbors FROM wide WHERE squared <= radius * radius GROUP BY ALL
"""

TOP_CONNECTED_BY_REACH = f"""
WITH {_PAIRS_CTES},
reach AS (
    SELECT anchor_id, count(DISTINCT person_id) AS n_people,
           count(DISTINCT person_id) FILTER (person_id NOT IN (SELECT person_id FROM connected_people))
               AS n_not_connected
    FROM pairs GROUP BY anchor_id)
SELECT (row_number() OVER (ORDER BY n_people DESC, anchor_id))::INTEGER AS rank, * FROM reach QUALIFY rank <= 20
"""

EXPOSURE_BY_AGE = f"""
WITH {_PAIRS_CTES},
marked AS (
    SELECT CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_decade,
           EXISTS (FROM anchors a WHERE p.person_id <> a.person_id AND {_SQUARED_DISTANCE} <= 36) AS near
    FROM people p)
SELECT age_decade, count(*) AS n_rows, count(*) FILTER (near) AS n_near, n_near / n_rows AS share_near
FROM marked GROUP BY age_decade
"""

CONTACT_CLUSTERS = f"""
WITH RECURSIVE {_PAIRS_CTES},
links AS MATERIALIZED (SELECT person_id AS a, anchor_id AS b FROM pairs UNION SELECT anchor_id, person_id FROM pairs),
joined(person_id, other) AS (
    SELECT a, a FROM links UNION SELECT l.b, j.other FROM joined j JOIN links l ON l.a = j.person_id),
clusters AS (SELECT person_id, min(other) AS cluster_id FROM joined GROUP BY person_id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""

CONTACT_HOPS = f"""
WITH RECURSIVE {_PAIRS_CTES},
everyone AS (SELECT person_id, x, y FROM persons UNION SELECT person_id, x, y FROM anchors),
links AS MATERIALIZED (
    SELECT DISTINCT p.person_id AS a, a.person_id AS b
    FROM everyone p JOIN everyone a ON p.person_id <> a.person_id AND {_SQUARED_DISTANCE} <= 36),
walks(person_id, hops, source_id) AS (
    SELECT person_id, 0, person_id FROM connected_people
    UNION SELECT l.b, w.hops + 1, w.source_id FROM walks w JOIN links l ON l.a = w.person_id WHERE w.hops < 5)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY hops, source_id) = 1
"""

DENSE_CROWDS = f"""
WITH RECURSIVE
homes AS (
    SELECT person_id, x, y FROM people WHERE isfinite(x) AND isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY x, y) = 1),
links AS MATERIALIZED (
    SELECT p.person_id AS a, a.person_id AS b
    FROM homes p JOIN homes a ON p.person_id <> a.person_id AND {_SQUARED_DISTANCE} <= 36),
counted AS (SELECT person_id, count(b) AS n_neighbors FROM homes LEFT JOIN links ON a = person_id GROUP BY ALL),
cores AS MATERIALIZED (SELECT person_id FROM counted WHERE n_neighbors >= 4),
joined(person_id, other) AS (
    SELECT person_id, person_id FROM cores
    UNION SELECT l.b, j.other FROM joined j JOIN cores USING (person_id) JOIN links l ON l.a = j.person_id),
crowds AS (SELECT person_id, min(other) AS crowd_id FROM joined GROUP BY person_id)
SELECT person_id, CASE WHEN n_neighbors >= 4 THEN 'core' WHEN crowd_id IS NULL THEN 'alone' ELSE 'edge' END AS role,
       crowd_id, n_neighbors
FROM counted LEFT JOIN crowds USING (person_id)
"""

WIDE_NEIGHBOR_BOUNDS = f"""
WITH {_PAIRS_CTES}
SELECT a.person_id AS anchor_id, count(*) FILTER ({_SQUARED_DISTANCE} <= 475 * 475) AS at_least, count(p.x) AS at_most
FROM anchors a LEFT JOIN persons p ON p.person_id <> a.person_id AND {_SQUARED_DISTANCE} <= 525 * 525
GROUP BY a.person_id
"""
