"""Proximity queries for people near connected people (app users)."""

from pyspark.sql import DataFrame, SparkSession

from nearsay.jobs import people as jobs
from nearsay.operators import people as population
from nearsay.operators.proximity import contacts, neighbors
from nearsay.operators.proximity.grid import as_points
from nearsay.operators.ranking import top_k
from nearsay.scratch import create_scratch_dir
from nearsay.sources.people_files import FLAGGED_FIELDS
from nearsay.sources.tables import read_table

COMPARED_RADII = (0, 3, 6, 12, 24)
WIDE_RADIUS = 500.0


def proximity_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (person, connected person) pairs within distance 6, with both people's details."""
    return jobs.list_pairs(
        *_files(spark, data_dir, "people", "connected"),
        create_scratch_dir(spark, "pairs"),
    )


def near_connected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct people within distance 6 of a connected person other than themselves."""
    return jobs.list_near_connected(
        *_files(spark, data_dir, "people", "connected"),
        create_scratch_dir(spark, "near"),
    )


def handshake_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people within distance 6 of each connected person in the handshake file."""
    return jobs.count_handshakes(
        *_files(spark, data_dir, "handshake"), create_scratch_dir(spark, "handshakes")
    )


def people_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all people with a random 10% flagged as connected, and write the three text files."""
    return jobs.generate_people_files(
        read_table(spark, data_dir, "people"), create_scratch_dir(spark, "people-files")
    )


def people_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the three people files into typed fields or a rejection reason."""
    loaded = jobs.load_people_files(
        *_files(spark, data_dir, *jobs.KINDS), create_scratch_dir(spark, "people-load")
    )
    return loaded.select("line_id", "kind", *FLAGGED_FIELDS, "problem")


def people_files_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that are inconsistent across the three people files, with the issue type."""
    return jobs.check_people_files(
        *_files(spark, data_dir, *jobs.KINDS), create_scratch_dir(spark, "people-check")
    )


def flag_connected_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people table with a flag for IDs present in ``connected_people``."""
    people, connected = (
        read_table(spark, data_dir, name) for name in ("people", "connected_people")
    )
    return jobs.flag_connected(people, connected, create_scratch_dir(spark, "flagged"))


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people within distance 6 of each connected person, using the typed tables."""
    return neighbors.neighbor_counts(*_read_people_and_connected(spark, data_dir))


def nearest_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person in range of connected people, return the nearest one and the number in range."""
    return _rename_to_person_id(
        neighbors.nearest_anchor(*_read_people_and_connected(spark, data_dir))
    )


def people_out_of_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people with no other connected person within distance 6."""
    return _rename_to_person_id(
        population.find_isolated_people(*_read_people_and_connected(spark, data_dir))
    )


def neighbor_counts_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each connected person's neighbors at several radii to show sensitivity to the default radius of 6."""
    return neighbors.neighbor_counts_by_radius(
        *_read_people_and_connected(spark, data_dir), COMPARED_RADII
    )


def approx_wide_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of people within distance 500 of each connected person, with a distance tolerance of 25."""
    return neighbors.approx_neighbor_counts(
        *_read_people_and_connected(spark, data_dir), WIDE_RADIUS
    )


def top_connected_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 connected people by number of distinct people within distance 6."""
    coverage = neighbors.anchor_coverage(*_read_people_and_connected(spark, data_dir))
    return top_k(coverage, "n_people", "anchor_id").select("rank", *coverage.columns)


def exposure_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of people within distance 6 of a connected person for each 10-year age bucket."""
    return population.exposure_by_age(*_read_people_and_connected(spark, data_dir))


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph linking people to nearby connected people."""
    return _rename_to_person_id(
        contacts.contact_clusters(*_read_people_and_connected(spark, data_dir))
    )


def contact_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's minimum hop count from a connected person, up to five hops of at most distance 6."""
    return _rename_to_person_id(
        contacts.contact_hops(*_read_people_and_connected(spark, data_dir))
    )


def dense_crowds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by spatial density and return their cluster assignments."""
    return _rename_to_person_id(
        contacts.dense_crowds(
            as_points(read_table(spark, data_dir, "people"), "person_id")
        )
    )


def _files(spark: SparkSession, data_dir: str, *kinds: str) -> list[DataFrame]:
    lines = read_table(spark, data_dir, "people_lines")
    return [lines.filter(f"kind = '{kind}'") for kind in kinds]


def _read_people_and_connected(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = (
        read_table(spark, data_dir, name) for name in ("people", "connected_people")
    )
    return [as_points(table, "person_id", keep=("age",)) for table in tables]


def _rename_to_person_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "person_id")
