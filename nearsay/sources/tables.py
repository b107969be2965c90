"""Parquet table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from nearsay.operators.frames import repartition_across_cores
from nearsay.sources.folders import Folder

# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20

_PERSON_SCHEMA = (
    "person_id bigint, x double, y double, name string, age int, email string"
)

SCHEMAS = {
    "people": _PERSON_SCHEMA,
    "connected_people": _PERSON_SCHEMA,
    "people_lines": "line_id bigint, kind string, line string",
    "book_reviews": (
        "review_id bigint, title string, price double, user_id string, score double, "
        "reviewed_at timestamp_ntz, text string"
    ),
    "book_details": "title string, authors string, published string, categories string",
    "review_csv_lines": "line_id bigint, kind string, file_name string, line_no int, line string",
    "tagged_sentences": (
        "sentence_id bigint, tokens array<string>, pos_tags array<string>, entity_tags array<string>, "
        "sentiment string"
    ),
    "word_vectors": "word string, vector array<float>",
    "spelling_words": "word string, freq bigint",
    "sentiment_weights": "word string, weight bigint",
    "tag_weights": "model string, feature string, tag string, weight bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``. It may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), name)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether table ``name`` exists in ``data_dir``."""
    return Folder(spark, table_path(data_dir, name)).size() > 0


def read_file_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The braces turn the path into a glob, so it can also match a single file."""
    return read_file_stream(spark, f"{data_dir}/{{{name}.parquet}}", name)


def repartition_if_small(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by ``key`` before an expensive stage if the files at ``path`` are too small to use all cores."""
    spark = df.sparkSession
    is_small = (
        Folder(spark, path).size()
        < spark.sparkContext.defaultParallelism * _ROW_GROUP_BYTES
    )
    return repartition_across_cores(df, key) if is_small else df


def repartition_by_size(
    df: DataFrame, path: str, key: str, task_bytes: int
) -> DataFrame:
    """Repartition by ``key`` across all cores, with up to about ``task_bytes`` of the input at ``path`` per task."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * (Folder(spark, path).size() // (num_cores * task_bytes) + 1), key
    )
