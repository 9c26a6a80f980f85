"""Builders for small DataFrames of synthetic test data."""

import json
from collections.abc import Iterable
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import schemas
from tests.awkward_market import at


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def day(offset: int):
    return at(2024, 1, 1) + timedelta(days=offset)


def closes(spark: SparkSession, **series: Iterable[float | None]) -> DataFrame:
    """Create close-only daily bars starting on 2024-01-01, using each keyword name as the symbol."""
    rows = [
        {"symbol": symbol, "timestamp": day(n), "close": close}
        for symbol in series
        for n, close in enumerate(series[symbol])
    ]
    return create_df(spark, schemas.BARS_SCHEMA, rows)


def message(
    offset: int, body: bytes | dict | None, recorded_at=None, partition: int = 0
) -> dict:
    value = json.dumps(body).encode() if isinstance(body, dict) else body
    return {
        "partition": partition,
        "offset": offset,
        "timestamp": recorded_at or at(2024, 8, 20),
        "topic": "bars",
        "value": value,
    }


def messages(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, schemas.MESSAGES_SCHEMA, rows)
