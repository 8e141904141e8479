"""Validate broker messages and route invalid ones to a quarantine table for later replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from skysift.schema import SAMPLE_SCHEMA, SAMPLE_FIELDS, SAMPLE_KEY
from skysift.sources.dataset import read_topic
from skysift.sources.json_messages import (
    decode_leniently,
    payload_text,
    with_json_object,
)
from skysift.storage.lake import Lake
from skysift.storage.scratch import materialize

VALID_SAMPLES = "valid_samples"
QUARANTINE = "quarantine"

# Identifies a message within its topic.
POSITION_KEY = ("partition_no", "offset_no")


def rejection_reason(sample: Column) -> Column:
    """Return a decoded sample's first validation error, or null. Missing readings are allowed."""
    reason = when(sample.isNull(), "malformed")
    for name in ("timestamp", "seq", "flight_id"):
        reason = reason.when(sample[name].isNull(), f"missing_{name}")
    return reason


def validate_messages(messages: DataFrame, lake: Lake) -> None:
    """Split one topic's messages into a typed table of valid samples and a quarantine table.

    The quarantine stores each rejected message's partition, offset, reason and raw payload.
    """
    decoded = with_json_object(messages, payload_text("value"), SAMPLE_SCHEMA, "sample")
    reason = rejection_reason(col("sample"))
    rejected_payload = when(reason.isNotNull(), col("value"))
    validated = decoded.select(
        *POSITION_KEY,
        "sample.*",
        reason.alias("reason"),
        rejected_payload.alias("value"),
    )
    # Parsing is expensive, so materialize the result once for both writes.
    validated = materialize(validated, "judged-messages")
    valid = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    lake.table(VALID_SAMPLES).replace(valid.select(*SAMPLE_FIELDS, *POSITION_KEY))
    lake.table(QUARANTINE).replace(rejected.select(*POSITION_KEY, "reason", "value"))


def read_message_statuses(lake: Lake) -> DataFrame:
    """Return each message's status: 'valid', or its rejection reason if quarantined."""
    valid = (
        lake.table(VALID_SAMPLES)
        .read()
        .select(*POSITION_KEY, lit("valid").alias("status"))
    )
    return valid.union(lake.table(QUARANTINE).read().select(*POSITION_KEY, "reason"))


def replay_quarantine(lake: Lake) -> DataFrame:
    """Reparse quarantined messages, accepting legacy firmware formats, and return each outcome.

    Recovered samples are upserted by partition and offset before being removed from quarantine,
    so an interrupted or repeated replay neither loses nor duplicates samples.
    """
    quarantine = lake.table(QUARANTINE)
    rejected = quarantine.read()
    is_recovered = rejection_reason(struct(*SAMPLE_KEY)).isNull()
    reparsed = decode_leniently(rejected, "value", keep=rejected.columns)
    reparsed = materialize(
        reparsed.withColumn("recovered", is_recovered), "replayed-messages"
    )
    recovered_samples = reparsed.filter("recovered").select(
        *SAMPLE_FIELDS, *POSITION_KEY
    )
    lake.table(VALID_SAMPLES).upsert(recovered_samples, POSITION_KEY)
    quarantine.replace(reparsed.filter("NOT recovered").select(*rejected.columns))
    return reparsed.select(*POSITION_KEY, *SAMPLE_KEY, "recovered")


def run_validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a dataset's telemetry messages and read their statuses from the output tables."""
    lake = Lake.scratch(spark, QUARANTINE)
    validate_messages(read_topic(spark, data_dir), lake)
    return read_message_statuses(lake)


def run_replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a dataset's telemetry messages, then replay the quarantined ones."""
    lake = Lake.scratch(spark, QUARANTINE)
    validate_messages(read_topic(spark, data_dir), lake)
    return replay_quarantine(lake)
