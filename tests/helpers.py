"""Shared DataFrame builders, result assertions and pure Python reference implementations."""

import math

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearsay.sources.tables import SCHEMAS, table_path


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_rows_equal(df, expected):
    """Assert that the rows match in any order, with a tolerance for floating-point rounding."""
    _assert_tuples_equal(collect_rows(df), sort_rows(expected))


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def extract_mentions(tags):
    """Return the start index, inclusive end index and entity type of each mention in a sentence's BIO tags."""
    mentions = []
    for index, tag in enumerate(tags):
        if (
            tag.startswith("I-")
            and mentions
            and mentions[-1][1:] == (index - 1, tag[2:])
        ):
            mentions[-1] = (mentions[-1][0], index, tag[2:])
        elif tag.startswith(("B-", "I-")):
            mentions.append((index, index, tag[2:]))
    return mentions


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql, data_dir):
    return _arrow_to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, column types and rows match the result of the SQL query."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    dtypes = list(map(_type_name, expected.schema.types))
    assert list(map(_type_name, actual.schema.types)) == dtypes
    if "double" in dtypes:
        _assert_tuples_equal(
            sort_rows(_arrow_to_tuples(actual)), sort_rows(_arrow_to_tuples(expected))
        )
    else:
        keys = [
            (name, "ascending")
            for name, dtype in zip(actual.column_names, dtypes)
            if not dtype.startswith("list")
        ]
        tables = [
            table.take(pc.sort_indices(table, keys))
            for table in (actual.cast(expected.schema), expected)
        ]
        assert tables[0].equals(tables[1])


def get_physical_plan(df, capsys):
    """Return the physical plan printed by ``explain``."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _assert_tuples_equal(actual, expected):
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(map(_values_equal, left, right)), (
            left,
            right,
        )


def _arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _type_name(data_type):
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(value):
    if isinstance(value, (int, float)) and math.isfinite(value):
        return 1, float(f"{value:.9g}") if isinstance(value, float) else value, ""
    return (0 if value is None else 2), 0, str(value)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
