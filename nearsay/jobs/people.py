"""Batch jobs for the people files. Inputs named ``*_lines`` have one raw ``line`` per row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearsay.functions.geometry import CONTACT_RADIUS
from nearsay.operators.frames import union_by_name, union_with_source
from nearsay.operators.people import (
    FLAG,
    select_anchors,
    find_file_inconsistencies,
    flag_listed,
    flag_random,
)
from nearsay.operators.proximity.neighbors import (
    ids_near_anchors,
    neighbor_counts,
    proximity_pairs,
)
from nearsay.scratch import store
from nearsay.sources.people_files import (
    FIELDS,
    FLAGGED_FIELDS,
    parse_people,
    with_numeric_age,
    write_people,
)
from nearsay.sources.sinks import quarantine, write_result

KINDS = ("people", "connected", "handshake")


def list_pairs(
    people_lines: DataFrame,
    connected_lines: DataFrame,
    output: str,
    radius: float = CONTACT_RADIUS,
    strict: bool = False,
) -> DataFrame:
    """Write every pair of a person and a nearby connected person to ``pairs``, with both people's details."""
    people, connected = _load_valid_records(
        {"people": people_lines, "connected": connected_lines}, output, strict
    )
    pairs = proximity_pairs(people.select(*FIELDS), connected.select(*FIELDS), radius)
    return write_result(pairs, f"{output}/pairs")


def list_near_connected(
    people_lines: DataFrame,
    connected_lines: DataFrame,
    output: str,
    radius: float = CONTACT_RADIUS,
    strict: bool = False,
) -> DataFrame:
    """Write the distinct ids of people near a connected person other than themselves to ``ids``."""
    people, connected = _load_valid_records(
        {"people": people_lines, "connected": connected_lines}, output, strict
    )
    return write_result(ids_near_anchors(people, connected, radius), f"{output}/ids")


def count_handshakes(
    handshake_lines: DataFrame,
    output: str,
    radius: float = CONTACT_RADIUS,
    strict: bool = False,
) -> DataFrame:
    """Count the people near each connected person in the flagged file, and write the result to ``counts``."""
    (flagged,) = _load_valid_records({"handshake": handshake_lines}, output, strict)
    return write_result(
        neighbor_counts(flagged, select_anchors(flagged), radius), f"{output}/counts"
    )


def generate_people_files(
    people: DataFrame, output: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Flag a random sample of people as connected and write all three files, consistent with that sample."""
    flagged = flag_random(people, "person_id", one_in, seed)
    write_people(people, f"{output}/people")
    write_people(select_anchors(flagged).drop(FLAG), f"{output}/connected")
    write_people(flagged, f"{output}/handshake")
    return flagged


def flag_connected(people: DataFrame, connected: DataFrame, output: str) -> DataFrame:
    """Combine the people and connected tables into a single ``flagged`` table."""
    return write_result(
        flag_listed(people, connected, "person_id"), f"{output}/flagged"
    )


def load_people_files(
    people_lines: DataFrame,
    connected_lines: DataFrame,
    handshake_lines: DataFrame,
    output: str,
) -> DataFrame:
    """Load the three files into ``tables``, partitioned by ``kind``, and write malformed lines to ``quarantine``.

    Returns one row per line, with either its typed fields or its ``problem``.
    """
    parsed = _parse_all_files(people_lines, connected_lines, handshake_lines)
    typed_df = with_numeric_age(
        parsed.filter("problem IS NULL").drop("line", "problem")
    )
    valid_df = write_result(typed_df, f"{output}/tables", partition_by=["kind"])
    malformed_df = write_result(
        parsed.filter("problem IS NOT NULL").drop(*FLAGGED_FIELDS),
        f"{output}/quarantine",
    )
    return union_by_name([valid_df, malformed_df.drop("line")])


def check_people_files(
    people_lines: DataFrame,
    connected_lines: DataFrame,
    handshake_lines: DataFrame,
    output: str,
) -> DataFrame:
    """Check that the three files describe the same people, and write any inconsistencies to ``issues``."""
    records = _parse_all_files(people_lines, connected_lines, handshake_lines).filter(
        "problem IS NULL"
    )
    return write_result(find_file_inconsistencies(records), f"{output}/issues")


def _parse_all_files(*line_dfs: DataFrame) -> DataFrame:
    return _parse_files(dict(zip(KINDS, line_dfs)))


def _parse_files(lines_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    return parse_people(
        union_with_source("kind", lines_by_kind), flagged=F.expr("kind = 'handshake'")
    )


def _load_valid_records(
    lines_by_kind: Mapping[str, DataFrame], output: str, strict: bool
) -> list[DataFrame]:
    """Return the valid records of each file. Malformed lines are written to ``bad_lines`` and fail a strict run.

    The raw lines are parsed once and materialised, so later passes read only the columns they need.
    """
    parsed = store(
        _parse_files(lines_by_kind).withColumn(
            "line", F.expr("if(problem IS NULL, NULL, line)")
        )
    )
    quarantine(
        parsed.filter("problem IS NOT NULL").drop(*FLAGGED_FIELDS),
        f"{output}/bad_lines",
        strict,
    )
    return [
        parsed.filter(f"kind = '{kind}' AND problem IS NULL").select(*FLAGGED_FIELDS)
        for kind in lines_by_kind
    ]
