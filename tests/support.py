"""Helpers for building small inputs and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.plans.sql import build_statement


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, where `schema` is a DDL string or the name of an input table."""
    spark_schema = schemas.TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def make_calls(spark: SparkSession, transcripts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one call per transcript and sequential IDs starting at 0."""
    return frame(
        spark, [(i, 1, None, t) for i, t in enumerate(transcripts)], "call_transcripts"
    )


def append_parquet_files(folder: Path, **tables: Iterable[tuple] | pa.Table) -> str:
    """Append one Parquet file to each named input table in a data folder."""
    for name, rows in tables.items():
        table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(rows, schemas.TABLES[name])
        )
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def read_tables(folder: str, *names: str) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{folder}/{name}.parquet") for name in names}


def to_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats so that summation order does not matter."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def run_sql(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run a named reference query on a data folder in DuckDB and return column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.execute(build_statement(name))
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, folder: str, name: str) -> None:
    columns, rows = run_sql(folder, name)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"extra rows: {extra[:3]}, missing rows: {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_operator_metric(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Run the query with AQE disabled and return the metric for each matching operator."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == operator
    ]


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
