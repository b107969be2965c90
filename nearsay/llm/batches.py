"""Add columns computed from Arrow arrays, in batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from nearsay.scratch import store

# Peak memory is tens of times this size, or tens of times the largest row if that is bigger.
_SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's batch size limit to a few megabytes unless already configured.

    Each task holds several off-heap copies of a batch, and Spark's default is sized for narrow rows.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, 3 * _SLICE_BYTES)
    return df.mapInArrow(func, schema)


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    schema: str,
    compute: Callable[..., Sequence],
    keep_inputs: bool = True,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same name.

    ``compute`` receives one Arrow array per input column and returns one array or list per new column. Null
    strings are passed as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """
    computed_schema = StructType.fromDDL(schema)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in input_columns]
    dropped_columns = {*computed_schema.names, *(() if keep_inputs else input_columns)}
    passthrough_indices = [
        index for index, name in enumerate(names) if name not in dropped_columns
    ]
    fields = [*(df.schema[index] for index in passthrough_indices), *computed_schema]
    arrow_types = [to_arrow_type(field.dataType) for field in computed_schema]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch):
                results = compute(
                    *(sanitize_strings(batch_slice[index]) for index in input_indices)
                )
                columns = [batch_slice[index] for index in passthrough_indices] + list(
                    map(_as_array, results, arrow_types)
                )
                yield pa.record_batch(columns, _positional_names(columns))

    output_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(_positional_names(fields), fields)
        ]
    )
    return map_batches(
        df.toDF(*_positional_names(names)), append_columns, output_schema
    ).toDF(*(field.name for field in fields))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices that each fit in ``_SLICE_BYTES`` or hold a single row."""
    if batch.num_rows > 1 and batch.nbytes > _SLICE_BYTES:
        yield from slices(batch.slice(0, batch.num_rows // 2))
        yield from slices(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def sanitize_strings(values: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD. Non-string arrays are returned unchanged."""
    if not (pa.types.is_string(values.type) or pa.types.is_large_string(values.type)):
        return values
    strings = values.fill_null("").cast(pa.string())
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in strings.view(pa.binary()).to_pylist()
            ]
        )
    return strings


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_row_id(df: DataFrame, row_id_col: str) -> DataFrame:
    """Add a unique id to every row, including duplicates. The result is stored so ids stay stable across retries."""
    return store(df.withColumn(row_id_col, F.monotonically_increasing_id()))


def split_by_length(
    documents: DataFrame, max_bytes: int, row_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into short (null text or at most ``max_bytes``) and long, adding ``row_id_col`` to the latter."""
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > max_bytes
    return documents.where(~is_long), with_row_id(documents.where(is_long), row_id_col)


def _as_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _positional_names(columns: Sequence) -> list[str]:
    return [f"c{index}" for index in range(len(columns))]
