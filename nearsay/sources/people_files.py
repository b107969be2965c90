"""Read and write people files: ``id,x,y,name,age,email[,handshake]`` per line, with no header or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearsay.functions.numbers import parse_double, parse_integer
from nearsay.operators.frames import with_column_evaluated_once

FIELDS = ["id", "x", "y", "name", "age", "email"]
FLAGGED_FIELDS = [*FIELDS, "handshake"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line`` along with its source ``file_name``."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name", "value AS line"
    )


def parse_people(lines: DataFrame, flagged: bool | Column = False) -> DataFrame:
    """Parse each ``line`` into seven fields and a ``problem`` column, which is null for valid lines.

    Coordinates are cast to double and the other fields remain raw strings. Extra fields are ignored,
    ``handshake`` is null unless the line is ``flagged``, and all fields are null for malformed lines.
    """
    flagged, parts = F.lit(flagged), F.col("_parts")
    split_df = with_column_evaluated_once(
        lines, "_parts", F.split("line", ",", len(FLAGGED_FIELDS) + 1)
    )
    values = {name: F.get(parts, index) for index, name in enumerate(FLAGGED_FIELDS)}
    point = F.struct(*(parse_double(values[axis]).alias(axis) for axis in "xy"))
    values.update(
        x=F.col("_point.x"),
        y=F.col("_point.y"),
        handshake=F.when(flagged, values["handshake"]),
    )

    too_few_fields = F.size(parts) < F.when(flagged, len(FLAGGED_FIELDS)).otherwise(
        len(FIELDS)
    )
    error = F.when(too_few_fields, "too_few_fields").when(
        F.expr("_point.x IS NULL OR _point.y IS NULL"), "bad_coordinate"
    )
    is_valid = error.isNull()
    fields = [F.when(is_valid, value).alias(name) for name, value in values.items()]
    return with_column_evaluated_once(split_df, "_point", point).select(
        *lines.columns, *fields, error.alias("problem")
    )


def with_numeric_age(people: DataFrame) -> DataFrame:
    """Cast ``age`` to an integer if it has one to three digits, otherwise set it to null."""
    return people.withColumn(
        "age", parse_integer(F.col("age"), "int", r"\A[0-9]{1,3}\z")
    )


def read_people(
    spark: SparkSession, path: str, flagged: bool = False, strict: bool = True
) -> DataFrame:
    """Read people files into a typed DataFrame. Fail on malformed lines if ``strict``, otherwise drop them."""
    parsed_df = parse_people(read_lines(spark, path), flagged)
    on_error_sql = "raise_error(concat(problem, ': ', line))" if strict else "false"
    valid_df = parsed_df.filter(f"if(problem IS NULL, true, {on_error_sql})")
    return with_numeric_age(valid_df.select(*(FLAGGED_FIELDS if flagged else FIELDS)))


def write_people(people: DataFrame, path: str) -> None:
    """Write comma-separated lines in column order, with nulls as empty fields.

    The format has no quoting, so commas and line breaks inside values are not escaped.
    """
    fields = ", ".join(f"coalesce(string(`{name}`), '')" for name in people.columns)
    people.selectExpr(f"concat_ws(',', {fields})").write.text(path)
