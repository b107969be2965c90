"""Read and write word vectors as text: one word and its components per line, separated by spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.functions.numbers import is_finite
from nearsay.operators.frames import with_column_evaluated_once
from nearsay.operators.text.vectors import DIMENSIONS


def read_word_vectors(
    spark: SparkSession, path: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Read ``word`` and ``vector`` columns. The word is everything before the vector, so it may contain spaces.

    The read fails if a line does not end in ``dimensions`` finite numbers.
    """
    lines = with_column_evaluated_once(
        spark.read.text(path), "parts", F.split("value", " ")
    )
    lines = with_column_evaluated_once(
        lines,
        "numbers",
        F.slice("parts", -dimensions, dimensions).try_cast("array<float>"),
    )
    is_valid = (F.size("parts") > dimensions) & F.forall("numbers", is_finite)
    parse_error = F.raise_error(
        F.concat(F.lit(f"expected a word and {dimensions} numbers: "), "value")
    )
    return lines.select(
        F.expr(f"substring_index(value, ' ', size(parts) - {dimensions}) AS word"),
        F.when(is_valid, F.col("numbers")).otherwise(parse_error).alias("vector"),
    )


def write_word_vectors(vectors: DataFrame, path: str) -> None:
    """Write word vectors as text, skipping words that contain a line break."""
    valid_df = vectors.filter(~F.col("word").rlike("[\n\r]"))
    valid_df.select(
        F.concat_ws(" ", "word", F.col("vector").cast("array<string>"))
    ).write.text(path)
