"""Shared helpers that read and prepare query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from nearsay.operators.text.annotate import Models
from nearsay.operators.text.segments import to_documents
from nearsay.sources.tables import read_table, repartition_if_small, table_path


def read_review_documents(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Read all reviews as documents, retaining the columns in ``keep``."""
    return to_documents(
        _read_repartitioned(spark, data_dir, "book_reviews", "review_id"),
        "review_id",
        keep=keep,
    )


def tagged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-labelled sentences."""
    return _read_repartitioned(spark, data_dir, "tagged_sentences", "sentence_id")


def read_models(spark: SparkSession, data_dir: str) -> Models:
    """Read the pretrained model tables."""
    return Models(*(read_table(spark, data_dir, name) for name in Models._fields))


def rename_to_review_id(df: DataFrame) -> DataFrame:
    """Rename ``doc_id`` to ``review_id`` and ``n_documents`` to ``n_reviews``."""
    return df.withColumnsRenamed({"doc_id": "review_id", "n_documents": "n_reviews"})


def _read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, partition_key: str
) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name), partition_key
    )
