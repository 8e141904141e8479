"""EMI event reports: episode detection, anomaly attribution and incident sample extracts."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import is_true
from skysift.functions.time import SECOND_MS, floor_epoch_ms
from skysift.operators.features import run_window_features, window_features
from skysift.operators.joins import null_safe_join, broadcast_if_small
from skysift.operators.samples import filter_valid_time
from skysift.operators.timeline import (
    merge_adjacent_intervals,
    with_bounded_window_columns,
    with_previous_value,
)
from skysift.operators.windows import filter_bounded_windows, window_ms
from skysift.schema import ATTITUDE, FLIGHT_KEY
from skysift.sources.dataset import read_telemetry
from skysift.storage.lake import Lake

INCIDENT_EXTRACTS = "incident_extracts"


def merge_spike_windows(
    features: DataFrame,
    aggregations: Mapping[str, tuple[Callable[[str], Column], Column]],
) -> DataFrame:
    """Merge adjacent spike windows into ``flight_id, start_ms, end_ms`` intervals with aggregates.

    ``aggregations`` maps each output column to an aggregate function, such as ``F.sum``, and the
    per-window expression to aggregate.
    """
    spikes = filter_bounded_windows(features.filter("emi_spike")).select(
        "flight_id",
        unix_millis("window_start").alias("start_ms"),
        unix_millis("window_end").alias("end_ms"),
        *(value.alias(name) for name, (_, value) in aggregations.items()),
    )
    aggregate_fns = {
        name: aggregate_fn for name, (aggregate_fn, _) in aggregations.items()
    }
    return merge_adjacent_intervals(spikes, FLIGHT_KEY, aggregate_fns)


def find_emi_episodes(features: DataFrame) -> DataFrame:
    """Return each run of consecutive spike windows with its length, peak EMI and anomaly count."""
    aggregations = {
        "windows": (F.sum, lit(1)),
        "emi_peak": (F.max, col("emi_max")),
        "anomaly_windows": (F.sum, is_true("perf_anomaly").cast("int")),
    }
    return merge_spike_windows(features, aggregations).select(
        "flight_id",
        timestamp_millis("start_ms").alias("episode_start"),
        timestamp_millis("end_ms").alias("episode_end"),
        *aggregations,
    )


def attribute_anomalies(features: DataFrame, max_lag_ms: int = 500) -> DataFrame:
    """Match each anomaly to the flight's latest spike at or before it.

    An anomaly is flagged as ``emi_related`` if that spike is within ``max_lag_ms``.
    """
    current_spike_ms = when(col("emi_spike"), col("window_ms"))
    events = filter_bounded_windows(
        features.filter("emi_spike OR perf_anomaly")
    ).select("flight_id", window_ms(), "emi_spike", "perf_anomaly")
    latest_spike_ms = coalesce(current_spike_ms, "earlier_spike")
    since_spike_ms = col("window_ms") - latest_spike_ms
    return (
        with_previous_value(
            events, FLIGHT_KEY, "window_ms", current_spike_ms, "earlier_spike"
        )
        .filter("perf_anomaly")
        .select(
            "flight_id",
            timestamp_millis("window_ms").alias("window_start"),
            timestamp_millis(latest_spike_ms).alias("spike_start"),
            since_spike_ms.alias("since_spike_ms"),
            is_true(since_spike_ms <= max_lag_ms).alias("emi_related"),
        )
    )


def find_incident_starts(features: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return ``flight_id, window_ms`` for the first window of each incident.

    An incident is a run of consecutive windows that have both a spike and an anomaly.
    """
    incident_windows = with_bounded_window_columns(
        features.filter("emi_spike AND perf_anomaly").select("flight_id", window_ms()),
        FLIGHT_KEY,
        "window_ms",
        lambda window_spec: {
            "step": col("window_ms") - lag("window_ms").over(window_spec)
        },
        back_ms=rules.window_ms,
    )
    return incident_windows.filter(~col("step").eqNullSafe(rules.window_ms)).drop(
        "step"
    )


def incident_extracts(
    samples: DataFrame, incidents: DataFrame, margin_ms: int = SECOND_MS
) -> DataFrame:
    """Return the samples within ``[-margin_ms, margin_ms)`` of each incident's start.

    Each incident is exploded into the three time buckets that its extract can overlap. This turns
    the range join into an equi-join whose key distributes a long flight across partitions.
    """
    center_bucket = floor_epoch_ms("window_ms", margin_ms)
    buckets = explode(
        array(center_bucket - margin_ms, center_bucket, center_bucket + margin_ms)
    )
    offset = col("timestamp") - col("window_ms")
    sample_cols = [name for name in samples.columns if name != "flight_id"]
    return (
        null_safe_join(
            filter_valid_time(samples).withColumn(
                "bucket", floor_epoch_ms("timestamp", margin_ms)
            ),
            broadcast_if_small(incidents.withColumn("bucket", buckets), "incidents"),
            ("flight_id", "bucket"),
            "inner",
        )
        .filter((offset >= -margin_ms) & (offset < margin_ms))
        .select(
            "flight_id",
            timestamp_millis("window_ms").alias("incident_start"),
            offset.alias("offset_ms"),
            *sample_cols,
        )
    )


def run_emi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every EMI episode in a dataset with its jitter anomaly count."""
    return find_emi_episodes(run_window_features(spark, data_dir))


def run_anomaly_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every jitter anomaly with the latest EMI spike at or before it."""
    return attribute_anomalies(run_window_features(spark, data_dir))


def run_incident_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw samples around every incident and read back the attitude and EMI columns."""
    samples = read_telemetry(spark, data_dir)
    table = Lake.scratch(spark, INCIDENT_EXTRACTS).table(INCIDENT_EXTRACTS)
    table.replace(
        incident_extracts(samples, find_incident_starts(window_features(samples)))
    )
    output_cols = (
        "flight_id",
        "incident_start",
        "offset_ms",
        "seq",
        *ATTITUDE,
        "emi_noise",
    )
    return table.read().select(*output_cols)
