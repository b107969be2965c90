"""Tests comparing the proximity operators with brute-force Python, with and without dense-region aggregation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nearsay.operators import people as population
from nearsay.operators.proximity import neighbors
from nearsay.settings import CROWD_PERCENT, CROWD_SIZE, ROWS_PER_TASK
from tests.helpers import assert_rows_equal, create_df, collect_rows

POINTS_SCHEMA = "id bigint, x double, y double"

EDGE_CASES = [
    ("a", 0.0, 0.0, "yes"),
    ("b", 0.0, 0.0, "yes"),
    ("on the circle", 6.0, 0.0, "no"),
    ("just outside", 6.0, 1.0, "no"),
    ("diagonal cell", -4.0, -4.0, "no"),
    ("in the square only", 5.0, 5.0, "no"),
    ("lonely", 100.0, 100.0, "yes"),
    ("padded flag", 200.0, 200.0, "yes "),
    ("beside the padded flag", 201.0, 200.0, "no"),
    ("nowhere", None, 0.0, "yes"),
    ("not a number", math.nan, math.nan, "yes"),
    ("infinite", math.inf, 0.0, "yes"),
]


def is_located(point):
    return all(value is not None and math.isfinite(value) for value in point[1:3])


def squared_distance(a, b):
    return (a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2])


def find_near_pairs(people, anchors, radius=6.0):
    return [
        (person, anchor)
        for person in filter(is_located, people)
        for anchor in filter(is_located, anchors)
        if person[0] != anchor[0]
        and squared_distance(person, anchor) <= radius * radius
    ]


def make_edge_case_points():
    """Build co-located, dense, collinear and sparse points, with duplicates, reused IDs and invalid or extreme values."""
    rng = random.Random(7)
    coords = [(1.0, 1.0)] * 30 + [(-3.0, -2.0)] * 15 + [(7.0, 1.0)] * 10
    coords += [(rng.uniform(20, 34), rng.uniform(20, 34)) for _ in range(110)]
    coords += [(34.0 + 5 * step, 30.0) for step in range(12)]
    coords += [
        (float(rng.randint(-60, 60)), float(rng.randint(-60, 60))) for _ in range(70)
    ]
    coords += [(None, 1.0), (math.nan, 1.0), (1.0, -math.inf), (-0.0, 0.0)]
    coords += [(1e300, 5.0)] * 9 + [(1e300, 9.0), (2e300, 5.0), (-1.7e308, 1.7e308)]
    ids = rng.sample(range(1000), len(coords))
    people = [(person_id, *coord) for person_id, coord in zip(ids, coords)]
    people += rng.sample(people, 15) + [
        (rng.choice(ids), *rng.choice(coords)) for _ in range(25)
    ]
    anchors = rng.sample(people, 60) + [
        (2000, 1.0, 1.0),
        (2001, 25.0, 25.0),
        (2002, None, None),
    ]
    return people, anchors + anchors[:4]


PEOPLE, ANCHORS = make_edge_case_points()
EXPECTED_PAIRS = find_near_pairs(PEOPLE, ANCHORS)
ANCHOR_IDS = {anchor[0] for anchor in ANCHORS}


@pytest.fixture(params=["open", "crowded", "crowds apart"])
def town(request, spark, configure):
    if request.param != "open":
        configure(CROWD_PERCENT, 100 if request.param == "crowds apart" else 0)
        configure(CROWD_SIZE, 8)
        configure(ROWS_PER_TASK, 200)
    return create_df(spark, POINTS_SCHEMA, PEOPLE), create_df(
        spark, POINTS_SCHEMA, ANCHORS
    )


def test_edge_cases(spark):
    people = create_df(
        spark, "id string, x double, y double, handshake string", EDGE_CASES
    )
    anchors = population.select_anchors(people)
    non_anchor_ids = ["diagonal cell", "on the circle"]
    expected = [
        ("a", "b"),
        ("b", "a"),
        *((person, anchor) for person in non_anchor_ids for anchor in "ab"),
    ]
    assert (
        collect_rows(
            neighbors.proximity_pairs(people, anchors).select("id", "anchor_id")
        )
        == expected
    )
    assert collect_rows(neighbors.ids_near_anchors(people, anchors)) == [
        (person,) for person in ["a", "b", *non_anchor_ids]
    ]
    assert collect_rows(neighbors.neighbor_counts(people, anchors)) == [
        ("a", 3),
        ("b", 3),
    ]
    zero_radius_counts = neighbors.neighbor_counts(
        people, anchors, 0, exclude_self=False
    )
    assert collect_rows(zero_radius_counts) == [("a", 2), ("b", 2), ("lonely", 1)]
    assert collect_rows(neighbors.ids_near_anchors(people, anchors.limit(0))) == []


def test_keeps_pair_within_radius_only_due_to_rounding(spark):
    points = create_df(spark, POINTS_SCHEMA, [(1, 6.0, 0.0), (2, -1e-17, 0.0)])
    assert collect_rows(neighbors.ids_near_anchors(points, points)) == [(1,), (2,)]


@pytest.mark.parametrize("radius", [-1.0, math.nan, math.inf])
def test_rejects_invalid_radius(spark, radius):
    points = create_df(spark, POINTS_SCHEMA, PEOPLE)
    with pytest.raises(ValueError, match="radius"):
        neighbors.ids_near_anchors(points, points, radius)


COORDINATES = (
    st.integers(-13, 13).map(float) | st.floats(-20, 20) | st.floats() | st.none()
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    points=st.lists(
        st.tuples(st.integers(0, 20), COORDINATES, COORDINATES),
        min_size=30,
        max_size=60,
    ),
    radius=st.sampled_from([0.0, 1e-200, 5.0, 6.0, 1e150]) | st.floats(0, 30),
)
def test_grid_join_matches_brute_force(spark, points, radius):
    df = create_df(spark, POINTS_SCHEMA, points)
    expected = [
        (*person, *anchor) for person, anchor in find_near_pairs(points, points, radius)
    ]
    assert_rows_equal(neighbors.proximity_pairs(df, df, radius), expected)


def test_proximity_pairs(town):
    assert_rows_equal(
        neighbors.proximity_pairs(*town),
        [(*person, *anchor) for person, anchor in EXPECTED_PAIRS],
    )


def test_proximity_semi_join(town):
    matched = {person for person, _ in EXPECTED_PAIRS}
    assert_rows_equal(
        neighbors.proximity_semi_join(*town),
        [person for person in PEOPLE if person in matched],
    )


def test_neighbor_counts_by_radius(town):
    radii = (0, 3, 6, 24)
    counts = Counter(
        (anchor[0], radius)
        for radius in radii
        for _, anchor in find_near_pairs(PEOPLE, ANCHORS, radius)
    )
    assert_rows_equal(
        neighbors.neighbor_counts_by_radius(*town, radii),
        [(*key, n) for key, n in counts.items()],
    )


def test_neighbor_counts(town):
    assert_rows_equal(
        neighbors.neighbor_counts(*town),
        Counter(anchor[0] for _, anchor in EXPECTED_PAIRS).items(),
    )


def test_approx_neighbor_counts_are_bounded_by_exact_counts(town):
    lower, upper = (
        Counter(anchor[0] for _, anchor in find_near_pairs(PEOPLE, ANCHORS, radius))
        for radius in (19, 21)
    )
    estimates = dict(collect_rows(neighbors.approx_neighbor_counts(*town, 20.0)))
    assert estimates.keys() == {anchor[0] for anchor in ANCHORS if is_located(anchor)}
    assert all(lower[anchor] <= n <= upper[anchor] for anchor, n in estimates.items())


def test_nearest_anchor(town):
    candidates_by_person = defaultdict(list)
    for person, anchor in EXPECTED_PAIRS:
        candidates_by_person[person[0]].append(
            (squared_distance(person, anchor), anchor[0])
        )
    expected = [
        (
            person,
            min(candidates)[1],
            math.sqrt(min(candidates)[0]),
            len({anchor for _, anchor in candidates}),
        )
        for person, candidates in candidates_by_person.items()
    ]
    assert_rows_equal(neighbors.nearest_anchor(*town), expected)


def test_anchor_coverage(town):
    ids_by_anchor = defaultdict(set)
    for person, anchor in EXPECTED_PAIRS:
        ids_by_anchor[anchor[0]].add(person[0])
    expected = [
        (anchor, len(ids), len(ids - ANCHOR_IDS))
        for anchor, ids in ids_by_anchor.items()
    ]
    assert_rows_equal(neighbors.anchor_coverage(*town), expected)


def test_find_isolated_people(town):
    isolated_ids = {person[0] for person in PEOPLE} - {
        person[0] for person, _ in EXPECTED_PAIRS
    }
    located_ids = {person[0] for person in PEOPLE if is_located(person)}
    assert_rows_equal(
        population.find_isolated_people(*town),
        [(key, key in located_ids, key in ANCHOR_IDS) for key in isolated_ids],
    )


def test_colocated_points_are_counted_without_enumerating_pairs(spark):
    people = spark.range(200_000).selectExpr("id", "1D AS x", "1D AS y")
    counts = neighbors.neighbor_counts(people, people.filter("id < 50000"))
    assert collect_rows(counts.groupBy("n_neighbors").count()) == [(199_999, 50_000)]


def test_ids_in_multiple_hotspots_are_counted_once(spark, configure):
    configure(CROWD_SIZE, 8)
    rng = random.Random(3)
    hotspots = [(5.0 * step, 0.0) for step in range(6)]
    people = [
        (person_id, *hotspot)
        for person_id in range(80)
        for hotspot in rng.sample(hotspots, rng.randint(1, 3))
    ]
    people += [(person_id, rng.uniform(-5, 30), 3.0) for person_id in range(70, 85)]
    anchors = rng.sample(people, 90)
    anchor_counts = Counter(
        person
        for person, _ in {
            (person[0], anchor[0])
            for person, anchor in find_near_pairs(people, anchors)
        }
    )
    nearest = neighbors.nearest_anchor(
        create_df(spark, POINTS_SCHEMA, people),
        create_df(spark, POINTS_SCHEMA, anchors),
    )
    assert_rows_equal(nearest.select("id", "n_anchors"), anchor_counts.items())


def test_million_ids_in_two_hotspots_are_counted_without_enumerating_pairs(spark):
    people = spark.range(10**6).selectExpr(
        "id", "inline(array(struct(1D, 1D), struct(-3D, -2D))) AS (x, y)"
    )
    coverage = neighbors.anchor_coverage(people, people.filter("id % 10 = 0"))
    assert collect_rows(coverage.groupBy("n_people").count()) == [(999_999, 10**5)]
