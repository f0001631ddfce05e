"""Shared test helpers. All plates, stations and addresses in the tests are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import urlparse
from urllib.request import url2pathname

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.plans.definitions import build_sql_query
from kerbline.settings import DEFAULT_SETTINGS
from kerbline.sources.schemas import TABLE_SCHEMAS


def record(record_id: int, **changes) -> dict:
    """Build a valid raw record with a unique plate and a score of 7.5. `changes` overrides the defaults."""
    defaults = {
        "record_id": record_id,
        "created_datetime": "2026-01-05 08:00:00+00",
        "modified_datetime": "2026-01-05 09:00:00+00",
        "latitude": 13.0,
        "longitude": 77.6,
        "vehicle_number": f"PLATE-{record_id}",
        "vehicle_type": "CAR",
        "violation_type": '["NO PARKING"]',
        "validation_status": "approved",
        "police_station": "Mill Lane",
        "location": "1 Mill Lane, Old Ward, Sample City",
        "junction_name": None,
    }
    return defaults | changes


def in_cell(row: int, column: int = 0) -> dict:
    """Return the centre coordinates of the grid cell at the given offset from cell 9600_55900."""
    grid = DEFAULT_SETTINGS.grid
    return {
        "latitude": (9600.5 + row) * grid.lat_step,
        "longitude": (55900.5 + column) * grid.lon_step,
    }


def on_day(day: int, hour: int = 8) -> dict:
    """Return a `created_datetime` override for the given day and hour in January 2026."""
    return {"created_datetime": f"2026-01-{day:02d} {hour:02d}:00:00+00"}


def make_hotspot_records(first_id: int, n: int, days: int = 3, **changes) -> list[dict]:
    """Build `n` records at one location, spread over `days` days."""
    return [record(first_id + i, **on_day(1 + i % days), **changes) for i in range(n)]


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from `rows`. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = "violations"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a copy of `df` and an accumulator that increments each time a job reads one of its rows."""
    spark = df.sparkSession
    read_counter = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(df.collect(), 2).map(
        lambda row: read_counter.add(1) or row
    )
    return spark.createDataFrame(counting_rdd, df.schema), read_counter


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by `order_by` (defaults to the column itself)."""
    return [row[0] for row in df.orderBy(order_by or column).select(column).collect()]


def collect_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict mapping each key to its value or tuple of values. Keys must be unique."""
    rows = df.select(key_col, *value_cols).collect()
    values_by_key = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(build_sql_query(name)).to_arrow_table()


def read_published_json(output_dir: str | Path, name: str) -> list:
    """Read a published JSON output (records or a single document) into a list without Spark."""
    path = Path(output_dir, f"{name}.json")
    files = [path] if path.is_file() else sorted(path.glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def metres_between(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (lat, lon) points."""
    lon_term = (
        math.cos(math.radians(a[0]))
        * math.cos(math.radians(b[0]))
        * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + lon_term))
    )


def reference_shortest_distances(
    start: int, edges: list[tuple[int, int, float]]
) -> dict[int, float]:
    """Compute the shortest distance from `start` to every reachable node using Bellman-Ford."""
    distances, previous = {start: 0.0}, None
    while distances != previous:
        previous = dict(distances)
        for src, dst, length in edges:
            if distances.get(src, math.inf) + length < distances.get(dst, math.inf):
                distances[dst] = distances[src] + length
    return distances


def corrupt_files(file_uris: Iterable[str]) -> None:
    """Overwrite a test's own Parquet files with invalid bytes so that any job reading them fails."""
    for uri in file_uris:
        Path(url2pathname(urlparse(uri).path)).write_bytes(b"spoilt for the test")


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(component) for component in component_by_node.values()}


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same rows, comparing only the columns of `expected`."""
    assert_same_tables(actual.select(*expected.columns).toArrow(), expected.toArrow())


def normalize_rows(table: pa.Table) -> list[tuple]:
    """Return rows in a deterministic order, with timestamps as epoch microseconds to ignore time zones."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    non_float_indices = [
        index
        for index, column in enumerate(columns)
        if not pa.types.is_floating(column.type)
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: ([repr(row[index]) for index in non_float_indices], repr(row)),
    )


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for got, wanted in zip(normalize_rows(actual), normalize_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got}\nexpected\n{wanted}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
