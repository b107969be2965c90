"""Flag app users and report on their coverage of the population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearsay.functions.geometry import CONTACT_RADIUS, has_position, position
from nearsay.operators.frames import union_by_name
from nearsay.operators.joins import lookup_join
from nearsay.operators.proximity.neighbors import ids_near_anchors, proximity_semi_join

FLAG = "handshake"

# Per-id consistency checks across the three people files: issue name -> SQL predicate that detects it.
_ISSUES = {
    "connected_not_in_people": "connected AND NOT people",
    "missing_from_handshake": "people AND NOT handshake",
    "handshake_not_in_people": "handshake AND NOT people",
    "connected_not_flagged": "connected AND NOT flagged",
    "flagged_not_connected": "flagged AND NOT connected",
    "several_positions": "moved",
}


def flag_members(people: DataFrame, condition: Column) -> DataFrame:
    """Add a ``handshake`` column that is ``yes`` where the condition is true and ``no`` otherwise."""
    return people.withColumn(FLAG, F.when(condition, "yes").otherwise("no"))


def flag_random(
    people: DataFrame, key: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Flag each id with probability ``1 / one_in``. Sampling is deterministic for a given id and seed."""
    return flag_members(
        people, F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(one_in)) == 0
    )


def flag_listed(people: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Flag the rows whose id occurs in ``members``. Duplicates in ``members`` do not multiply rows."""
    joined = lookup_join(
        people, members.selectExpr(key, "true AS listed").distinct(), [key], "left"
    )
    return flag_members(joined, F.col("listed")).select(*people.columns, FLAG)


def select_anchors(
    flagged: DataFrame, flag: str = FLAG, value: str = "yes"
) -> DataFrame:
    """Return the rows whose flag equals ``value``. The match is case- and whitespace-sensitive."""
    return flagged.filter(F.col(flag) == value)


def find_isolated_people(
    people: DataFrame, anchors: DataFrame, radius: float = CONTACT_RADIUS
) -> DataFrame:
    """Return the ids with no other anchor in range, with ``has_position`` and ``is_connected`` as diagnostics."""
    indicator_dfs = [
        people.select(
            "id",
            F.coalesce(has_position(*position()), F.lit(False)).alias("has_position"),
        ),
        ids_near_anchors(people, anchors, radius).selectExpr("id", "true AS near"),
        anchors.selectExpr("id", "true AS connected"),
    ]
    return (
        union_by_name(indicator_dfs)
        .groupBy("id")
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("has_position", "near", "connected")
            )
        )
        .filter("has_position IS NOT NULL AND near IS NULL")
        .selectExpr("id", "has_position", "connected IS NOT NULL AS is_connected")
    )


def exposure_by_age(
    people: DataFrame, anchors: DataFrame, radius: float = CONTACT_RADIUS
) -> DataFrame:
    """Compute the share of rows near an anchor per ``age_decade`` (null for a missing or negative age)."""
    people = people.selectExpr(
        "id", "x", "y", "if(age >= 0, age - age % 10, NULL) AS age_decade"
    )
    exposed = proximity_semi_join(people, anchors, radius).selectExpr(
        "age_decade", "true AS near"
    )
    return (
        people.selectExpr("age_decade", "false AS near")
        .unionByName(exposed)
        .groupBy("age_decade")
        .agg(F.expr("count_if(NOT near) AS n_rows"), F.expr("count_if(near) AS n_near"))
        .selectExpr("*", "n_near / n_rows AS share_near")
    )


def find_file_inconsistencies(records: DataFrame) -> DataFrame:
    """Return ``id`` and ``issue`` for each inconsistency among the people, connected and handshake records.

    ``records`` holds the valid rows of all three files, with ``kind`` identifying the source.
    """
    id_summary = records.groupBy("id").agg(
        *(
            F.expr(f"bool_or(kind = '{kind}') AS {kind}")
            for kind in ("people", "connected", "handshake")
        ),
        F.expr(f"bool_or({FLAG} <=> 'yes') AS flagged"),
        F.expr("min(x) != max(x) OR min(y) != max(y) AS moved"),
    )
    issues = ", ".join(
        f"if({condition}, '{issue}', NULL)" for issue, condition in _ISSUES.items()
    )
    return id_summary.selectExpr("id", f"explode(array({issues})) AS issue").filter(
        "issue IS NOT NULL"
    )
