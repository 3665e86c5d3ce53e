"""Helpers for building small datasets and for comparing results."""

import json
import os
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TODAY = date(2024, 3, 15)

Dataset = dict[str, list[dict]]


def sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def request(
    seq: int,
    kind: str,
    body: dict | str | None = None,
    at: datetime | None = None,
    **path_id: int,
) -> dict:
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {
        "seq": seq,
        "requested_at": at or datetime(2024, 3, 15, 9),
        "kind": kind,
        "body": payload,
        **path_id,
    }


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in records(df)]


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {record[key]: record for record in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key
