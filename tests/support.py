"""Test helpers for building small feeds and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epilake.schemas import Feed

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# Spark config overrides that force small test inputs through the code paths meant for large datasets.
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.epilake.hot_key_rows": "5",
}
SMALL_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "128"}
SMALL_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_feed_table(feed: Feed, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the feed's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in feed.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_feed_table(feed, rows), feed.ddl)


def write_feed(data_dir: Path, feed: Feed, rows: Iterable[Mapping]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_feed_table(feed, rows), data_dir / f"{feed.name}.parquet")
    return str(data_dir)


def read_feed_rows(data_dir: str, feed: Feed) -> list[dict]:
    return pq.read_table(f"{data_dir}/{feed.name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB on the Parquet tables in `data_dir`; return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [str(data_type).lower() for data_type in result.types]
        columns = zip(
            result.columns,
            (DUCKDB_TO_SPARK_TYPES.get(name, name) for name in types),
            strict=True,
        )
        return list(columns), result.fetchall()


def rows_in(frame: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in frame.toArrow().columns), strict=True)
    )


def physical_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue()


def read_data_files(data_dir: str | Path) -> dict[str, bytes]:
    """Read the files under `data_dir`, keyed and sorted by relative path, skipping marker and checksum files."""
    files = (path for path in sorted(Path(data_dir).rglob("[!._]*")) if path.is_file())
    return {str(path.relative_to(data_dir)): path.read_bytes() for path in files}


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert frame.dtypes == columns, f"{frame.dtypes} != {columns}"
    assert_same_rows(frame, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = sorted(
        rows_in(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
