"""Read corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from nearsay.operators.frames import repartition_across_cores
from nearsay.sources.folders import Folder
from nearsay.sources.tables import table_path

# Spark's minimum input split size. Scanning a table with fewer bytes per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table, repartitioning it if it is too small for the scan to use every core."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    is_small = (
        Folder(spark, path).size()
        < spark.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
    )
    return repartition_across_cores(df) if is_small else df
