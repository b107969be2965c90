"""Numeric conversions. Parsing is strict: invalid input returns null and never raises an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"

# Ordered from narrowest to widest; each type can hold every value of the preceding types.
_TYPES = ["int", "bigint", "double", "string"]


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN is not, as Spark orders it above infinity. Null returns null."""
    return F.abs(number) < math.inf


def to_fixed_point(number: Column) -> Column:
    """Convert a model weight to integer millionths, so that sums are independent of order."""
    return F.rint(number * 1_000_000).cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse a finite double, allowing an optional sign, fraction, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_integer(text: Column, data_type: str, pattern: str = _INTEGER) -> Column:
    """Parse an integer of ``data_type`` from text that matches ``pattern`` and is within the type's range."""
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse text as an ``int``, ``bigint``, ``double`` or ``string``."""
    if data_type == "string":
        return text
    return (
        parse_double(text) if data_type == "double" else parse_integer(text, data_type)
    )


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the narrowest type for which :func:`parse_as_type` accepts all values; ``string`` if all are null."""
    rank = F.coalesce(
        *(
            F.when(parse_as_type(text, name).isNotNull(), rank)
            for rank, name in enumerate(_TYPES)
        )
    )
    return F.lit(_TYPES)[F.coalesce(F.max(rank), F.lit(len(_TYPES) - 1))]
