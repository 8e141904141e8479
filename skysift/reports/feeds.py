"""Source reconciliation and schema drift reports on the raw feeds, before ingestion."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, lit
from pyspark.sql.types import StructType

from skysift.functions.time import utc_day
from skysift.operators.samples import filter_complete_keys
from skysift.schema import SAMPLE_SCHEMA, SAMPLE_FIELDS, SAMPLE_KEY
from skysift.sources.csv_logs import decode_csv_files
from skysift.sources.dataset import read_feed, read_topic
from skysift.sources.json_messages import (
    decode_json_files,
    decode_messages,
    extract_payload_keys,
)


def reconcile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each flight's distinct samples: in total, per source and in exactly one source."""
    source_bits = {name: 1 << index for index, name in enumerate(sources)}
    tagged_keys = [
        filter_complete_keys(samples).select(
            *SAMPLE_KEY, lit(source_bits[name]).alias("seen")
        )
        for name, samples in sources.items()
    ]
    bitmask = col("seen")
    return (
        reduce(DataFrame.union, tagged_keys)
        .groupBy(*SAMPLE_KEY)
        .agg(bit_or(bitmask).alias("seen"))
        .groupBy("flight_id")
        .agg(
            count("*").alias("samples"),
            *(
                count_if(bitmask.bitwiseAND(source_bits[name]) > 0).alias(f"in_{name}")
                for name in sources
            ),
            count_if(bit_count(bitmask) == 1).alias("in_one_only"),
        )
    )


def compute_payload_key_drift(messages: DataFrame) -> DataFrame:
    """Count broker messages by arrival day, payload key and value type.

    This exposes the unknown keys and mistyped values that decoding silently drops.
    """
    payloads = messages.select(utc_day("broker_ts").alias("arrival_day"), "value")
    return (
        extract_payload_keys(payloads, "value", keep=["arrival_day"])
        .groupBy("arrival_day", "key_name", "value_kind")
        .agg(count("*").alias("messages"))
        .withColumn("in_schema", col("key_name").isin(*SAMPLE_FIELDS))
    )


def run_reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each flight's samples across the broker, the hub and the two landing folders."""
    # Spark cannot push column pruning into the decoders, so parse only the key fields.
    key_schema = StructType([SAMPLE_SCHEMA[name] for name in SAMPLE_KEY])
    load_feed = partial(read_feed, spark, data_dir)
    return reconcile_sources(
        {
            "broker": decode_messages(
                read_topic(spark, data_dir), "value", schema=key_schema
            ),
            "hub": decode_messages(
                load_feed("hub_messages"), "body", schema=key_schema
            ),
            "csv": decode_csv_files(load_feed("landing_csv"), key_schema),
            "json": decode_json_files(load_feed("landing_json"), key_schema),
        }
    )


def run_payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of the keys and value types in the telemetry topic's payloads."""
    return compute_payload_key_drift(read_topic(spark, data_dir))
