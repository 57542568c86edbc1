"""Helpers for building small test tables and comparing results."""

import io
import math
import zipfile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.schemas import TABLE_SCHEMAS


def build_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_rows(data_dir: Path, table_name: str, rows: list) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )
    return str(data_dir)


def write_mirror(mirror_dir: Path, content_by_url: dict[str, bytes]) -> str:
    """Write each file to a path derived from its URL, as a site mirroring tool would."""
    for url, content in content_by_url.items():
        path = mirror_dir / url.removeprefix("https://")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(mirror_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in (
            Path(data_dir, f"{table_name}.parquet") for table_name in TABLE_SCHEMAS
        ):
            if path.exists():
                connection.register(path.stem, pq.read_table(path))
        result = connection.sql(query)
        return result.columns, result.fetchall()


def build_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(
                name, data.encode("latin-1") if isinstance(data, str) else data
            )
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_same_value, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b
