"""Monitoring queries that complement gold. Each streams samples and appends finalized rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    lit,
    pmod,
    session_window,
    shiftleft,
    shiftright,
    size,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skysift.config import RULES, Rules
from skysift.functions.numeric import finite
from skysift.functions.time import SECOND_MS, format_duration
from skysift.operators.features import window_features
from skysift.operators.quality import score_windows
from skysift.operators.samples import filter_complete_keys, filter_valid_flight_time
from skysift.operators.windows import STREAM_WINDOW_COL
from skysift.storage.lake import Lake
from skysift.streaming.job import CATCH_UP, Pace, StreamJob
from skysift.streaming.replay import replay_and_read_table

DISTINCT_SAMPLES = "distinct_samples"
ROLLING_QUALITY = "rolling_quality"
LINK_SESSIONS = "link_sessions"
SPIKE_ANOMALY_PAIRS = "spike_anomaly_pairs"

# Sequence numbers that differ only in this many low bits belong to the same block.
_BLOCK_BITS = 8


def start_distinct_samples(
    samples: DataFrame, lake: Lake, pace: Pace = CATCH_UP, rules: Rules = RULES
) -> StreamingQuery:
    """Check window completeness on distinct samples, so duplicates cannot inflate the count.

    A window's state is the set of its sample keys, retained only while the window is open. Unlike
    ``dropDuplicates``, ``collect_set`` deduplicates before the shuffle. There is one set per block
    of sequence numbers, which bounds the set size even if a flight's clock has frozen.
    """
    job = StreamJob(lake, DISTINCT_SAMPLES, pace)
    window = F.window("ts", format_duration(rules.window_ms)).alias("window")
    offset_ms = pmod("timestamp", lit(rules.window_ms))
    dedup_key = shiftleft(offset_ms, _BLOCK_BITS) + pmod("seq", lit(2**_BLOCK_BITS))
    counts = (
        job.on_event_time(filter_complete_keys(samples), rules)
        .groupBy(window, "flight_id", shiftright("seq", _BLOCK_BITS).alias("block"))
        .agg(size(collect_set(dedup_key)).alias("samples"))
        .groupBy("window", "flight_id")
        .agg(F.sum("samples").alias("samples"))
    )
    is_complete = (
        (col("samples") >= rules.min_samples).cast("int").alias("qc_missing_ok")
    )
    start = col("window.start").alias("window_start")
    return job.append_windows(
        counts.select("flight_id", start, "samples", is_complete), rules
    )


def start_rolling_quality(
    samples: DataFrame,
    lake: Lake,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    span_ms: int = SECOND_MS,
) -> StreamingQuery:
    """Smooth quality scores with a moving average over ``span_ms`` that slides by one window."""
    job = StreamJob(lake, ROLLING_QUALITY, pace)
    sliding_window = F.window(
        STREAM_WINDOW_COL, format_duration(span_ms), format_duration(rules.window_ms)
    ).alias("span")
    rolling_scores = (
        score_windows(job.on_event_time(samples, rules), rules)
        .groupBy("flight_id", sliding_window)
        .agg(
            count("*").alias("windows"),
            avg("qc_score").alias("qc_avg"),
            F.min("qc_score").alias("qc_min"),
        )
        .selectExpr(
            "flight_id", "span.start AS span_start", "windows", "qc_avg", "qc_min"
        )
    )
    return job.append_windows(rolling_scores, rules)


def start_link_sessions(
    samples: DataFrame,
    lake: Lake,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    silence_ms: int = 2 * SECOND_MS,
) -> StreamingQuery:
    """Emit each radio link session once its flight has been inactive for over ``silence_ms``.

    Sessions are merged within each input partition first, so a flight's task receives partial
    sessions instead of raw samples.
    """
    job = StreamJob(lake, LINK_SESSIONS, pace)
    # The extra microsecond keeps samples exactly silence_ms apart in the same session.
    session = session_window("ts", f"{silence_ms * 1000 + 1} microseconds").alias(
        "session"
    )
    sessions = (
        job.on_event_time(filter_valid_flight_time(samples), rules)
        .groupBy("flight_id", session)
        .agg(
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
            count("*").alias("samples"),
            F.min(finite("rssi")).alias("rssi_min"),
            F.max(finite("emi_noise")).alias("emi_peak"),
        )
    )
    return job.append_windows(sessions.drop("session"), rules)


def start_spike_anomaly_pairs(
    samples: DataFrame,
    lake: Lake,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    within_ms: int = 500,
) -> StreamingQuery:
    """Pair each interference spike with the anomalies that start at most ``within_ms`` after it.

    An unmatched spike emits one row with a null anomaly once the watermark rules out a match.
    This uses sliding windows because a stream-stream join would keep all of a flight's state
    under one key, while each sliding window holds only a few feature windows.
    """
    job = StreamJob(lake, SPIKE_ANOMALY_PAIRS, pace)
    span_ms = (within_ms // rules.window_ms + 1) * rules.window_ms
    sliding_window = F.window(
        STREAM_WINDOW_COL, format_duration(span_ms), format_duration(rules.window_ms)
    ).alias("span")
    delay_ms = unix_millis("anomaly_start") - unix_millis("spike_start")
    pairs = (
        window_features(
            job.on_event_time(filter_valid_flight_time(samples), rules), rules
        )
        .filter("emi_spike OR perf_anomaly")
        .groupBy("flight_id", sliding_window)
        .agg(
            F.min(when(col("emi_spike"), col("window_start"))).alias("spike_start"),
            collect_list(when(col("perf_anomaly"), col("window_start"))).alias(
                "anomalies"
            ),
        )
        .filter("spike_start = span.start")
        .select(
            "flight_id",
            "spike_start",
            explode_outer("anomalies").alias("anomaly_start"),
        )
        .withColumn("delay_ms", delay_ms)
    )
    return job.append_windows(pairs, rules)


def run_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return each window's completeness after deduplication."""
    return replay_and_read_table(
        spark, data_dir, start_distinct_samples, DISTINCT_SAMPLES
    )


def run_rolling_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return each flight's rolling one-second quality score."""
    return replay_and_read_table(
        spark, data_dir, start_rolling_quality, ROLLING_QUALITY
    )


def run_link_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return its radio link sessions."""
    return replay_and_read_table(spark, data_dir, start_link_sessions, LINK_SESSIONS)


def run_spike_anomaly_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return each spike paired with the anomalies that followed it."""
    return replay_and_read_table(
        spark, data_dir, start_spike_anomaly_pairs, SPIKE_ANOMALY_PAIRS
    )
