"""Reports on radio link quality and aircraft clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    try_multiply,
    try_sum,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import finite, fraction_true
from skysift.functions.time import arrival_delay_ms, saturating_subtract
from skysift.operators.ranks import LOWER_MEDIAN, with_quantiles
from skysift.operators.samples import filter_complete_keys, filter_valid_flight_time
from skysift.operators.sequence import with_sequence_gap
from skysift.schema import FLIGHT_KEY, RADIO, SAMPLE_KEY
from skysift.sources.dataset import read_telemetry


def compute_packet_loss(samples: DataFrame) -> DataFrame:
    """Count received, duplicate and lost messages per flight.

    Sequence number resets are reported separately and do not count as loss.
    """
    gap = col("seq_gap")
    lost_count = when(gap > 1, gap - 1).otherwise(0)
    sent_count = col("lost").cast("double") + col("received") - col("repeats")
    return (
        with_sequence_gap(filter_complete_keys(samples).select(*SAMPLE_KEY))
        .groupBy("flight_id")
        .agg(
            count("*").alias("received"),
            count_if(gap == 0).alias("repeats"),
            count_if(gap < 0).alias("resets"),
            count_if(gap > 1).alias("loss_events"),
            # An overflow from one flight's corrupt sequence numbers must not fail the whole report.
            try_sum(lost_count).alias("lost"),
            F.max(lost_count).alias("longest_loss"),
        )
        .withColumn("loss_rate", col("lost") / sent_count)
    )


def compute_loss_by_signal(
    samples: DataFrame, rules: Rules = RULES, band_db: int = 5
) -> DataFrame:
    """Compute the fleet-wide loss rate of the next message, by RSSI band and EMI level."""
    # Reverse the timestamp and seq order so that each gap is measured to the next sample.
    reversed_samples = filter_complete_keys(samples).selectExpr(
        "flight_id", "~timestamp AS timestamp", "~seq AS seq", *RADIO
    )
    rssi_band = try_multiply(floor(F.max(finite("rssi")) / band_db), lit(band_db))
    is_next_lost = col("step") > 1
    return (
        with_sequence_gap(reversed_samples)
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.max("seq_gap").alias("step"),
            rssi_band.alias("rssi_band"),
            (F.max(finite("emi_noise")) > rules.spike_level).alias("high_emi"),
        )
        .filter("step > 0")
        .groupBy("rssi_band", "high_emi")
        .agg(
            count("*").alias("steps"),
            count_if(is_next_lost).alias("losses"),
            fraction_true(is_next_lost).alias("loss_share"),
        )
    )


def compute_clock_offsets(samples: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute arrival delay statistics and classify clock skew for each flight.

    A clock that is 'behind' has its own rows dropped by the watermark, while one that is 'ahead'
    causes other flights' rows to be dropped. ``stragglers`` counts samples whose delay exceeds
    the flight's median by more than the allowed lateness.
    """
    delays = filter_valid_flight_time(samples).select(
        "flight_id", arrival_delay_ms().alias("delay")
    )
    lateness_ms = rules.lateness_ms
    clock_status = (
        when(col("median_delay_ms") < -lateness_ms, "ahead")
        .when(col("min_delay_ms") > lateness_ms, "behind")
        .otherwise("ok")
    )
    return (
        with_quantiles(delays, FLIGHT_KEY, "delay", {"median": LOWER_MEDIAN})
        .groupBy("flight_id")
        .agg(
            count("*").alias("samples"),
            F.min("delay").alias("min_delay_ms"),
            F.max("median").alias("median_delay_ms"),
            count_if(saturating_subtract("delay", col("median")) > lateness_ms).alias(
                "stragglers"
            ),
        )
        .withColumn("clock", clock_status)
    )


def run_packet_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost messages, duplicates and sequence number resets per flight."""
    return compute_packet_loss(read_telemetry(spark, data_dir))


def run_loss_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message loss by signal strength and interference."""
    return compute_loss_by_signal(read_telemetry(spark, data_dir))


def run_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and clock skew per flight."""
    return compute_clock_offsets(read_telemetry(spark, data_dir))
