"""Helpers for building small telemetry tables in tests."""

import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.pandas.types import from_arrow_schema

from skysift.schema import READINGS

# 2025-03-03 00:00 UTC, aligned to window, period, hour and day boundaries.
T0 = 1_740_960_000_000

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TELEMETRY_SCHEMA = pa.schema(
    [("timestamp", pa.int64()), ("seq", pa.int64()), ("flight_id", pa.string())]
    + [(name, pa.float64()) for name in READINGS]
    + [("ingest_ts", TIMESTAMP_TYPE)]
)


def sample(
    timestamp: int | None,
    seq: int | None = 0,
    flight_id: str | None = "A",
    delay_ms: int = 0,
    **readings: float | None,
) -> dict:
    """Build a sample ingested ``delay_ms`` after its event time. Readings default to 0."""
    arrival_ms = (timestamp if timestamp and abs(timestamp) < 2 * T0 else T0) + delay_ms
    key = {"timestamp": timestamp, "seq": seq, "flight_id": flight_id}
    return (
        key | dict.fromkeys(READINGS, 0.0) | readings | {"ingest_ts": arrival_ms * 1000}
    )


def window(
    start: int = T0, rows: int = 10, flight_id: str | None = "A", **fields
) -> list[dict]:
    """Build samples 10 ms apart. A field given as a list cycles through its values."""

    def get_fields_at(index: int) -> dict:
        return {
            k: v[index % len(v)] if isinstance(v, list) else v
            for k, v in fields.items()
        }

    return [
        sample(start + 10 * i, (start - T0) // 10 + i, flight_id, **get_fields_at(i))
        for i in range(rows)
    ]


def telemetry_table(samples: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(samples), TELEMETRY_SCHEMA)


def make_telemetry_df(spark: SparkSession, samples: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(telemetry_table(samples))


def values(rows: DataFrame, *col_names: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, timestamps as ms since ``T0``."""
    ts_cols = {name for name, dtype in rows.dtypes if dtype == "timestamp"}
    columns = [
        unix_millis(c) - T0 if c in ts_cols else c for c in col_names or rows.columns
    ]
    collected = map(tuple, rows.select(*columns).collect())
    return sorted(collected, key=nulls_first)


def nulls_first(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


class Inbox:
    """A streaming file source directory that tests write batches of samples to."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark, self._folder = spark, folder
        folder.mkdir()

    def deliver(self, samples: Iterable[Mapping]) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(telemetry_table(samples), self._folder / f"{file_index}.parquet")

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(from_arrow_schema(TELEMETRY_SCHEMA))
        return reader.parquet(str(self._folder))
