"""Approximate fleet-wide statistics from sketches and sampling, where exact ones cost too much."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import finite, is_finite, is_true
from skysift.functions.time import HOUR_MS, arrival_delay_ms, floor_timestamp, utc_day
from skysift.operators.features import jitter_column_name, run_window_features
from skysift.operators.samples import filter_complete_keys, filter_non_null_time
from skysift.operators.windows import aggregate_by_window
from skysift.schema import ATTITUDE, SAMPLE_KEY, WINDOW_KEY
from skysift.sources.dataset import read_telemetry
from skysift.storage.lake import Lake

DAILY_TRAFFIC = "daily_traffic"

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000

# A theta sketch keeps the 2^14 lowest hashes regardless of input order, using at most 128 KB.
# Distinct counts are exact up to that cardinality and have a standard error of 0.8% above it.
SKETCH_BITS = 14


def estimate_window_quantiles(
    samples: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rules: Rules = RULES,
) -> DataFrame:
    """Estimate percentiles of the window metrics that have thresholds, for threshold tuning."""
    metrics = {
        "emi_max": F.max("emi_noise"),
        "gx_std": stddev_pop("gx"),
        **{jitter_column_name(axis): stddev_pop(axis) for axis in ATTITUDE},
    }
    quantiles = [pct / 100 for pct in percentiles]
    return (
        aggregate_by_window(
            samples,
            *(finite(m).alias(name) for name, m in metrics.items()),
            rules=rules,
        )
        .unpivot([], list(metrics), "metric", "value")
        .groupBy("metric")
        .agg(
            count("value").alias("windows"),
            percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("metric", "windows", posexplode("estimates").alias("index", "estimate"))
        .select(
            "metric",
            get(lit(list(percentiles)), "index").alias("pct"),
            "windows",
            "estimate",
        )
    )


def estimate_arrival_delay(
    samples: DataFrame, percentiles: Sequence[int] = (50, 95, 99), rules: Rules = RULES
) -> DataFrame:
    """Estimate delay percentiles and count samples over the allowed lateness, per ingest hour."""
    delay = arrival_delay_ms()
    quantiles = [pct / 100 for pct in percentiles]
    hourly_stats = (
        filter_non_null_time(samples)
        .groupBy(floor_timestamp("ingest_ts", HOUR_MS).alias("ingest_hour"))
        .agg(
            count("*").alias("samples"),
            count_if(delay > rules.lateness_ms).alias("over_limit"),
            percentile_approx(delay, quantiles, PERCENTILE_ACCURACY).alias("delays"),
        )
    )
    percentile_cols = {
        f"p{pct}_ms": col("delays")[index] for index, pct in enumerate(percentiles)
    }
    return hourly_stats.withColumns(percentile_cols).drop("delays")


def daily_traffic(samples: DataFrame) -> DataFrame:
    """Return the row count and theta sketches of distinct flights and samples per ingest day."""
    return (
        filter_complete_keys(samples)
        .groupBy(utc_day("ingest_ts").alias("ingest_day"))
        .agg(
            count("*").alias("received"),
            # Hash first, because the sketch would ignore an empty-string flight_id.
            theta_sketch_agg(xxhash64("flight_id"), SKETCH_BITS).alias("flights"),
            theta_sketch_agg(xxhash64(*SAMPLE_KEY), SKETCH_BITS).alias("samples"),
        )
    )


def estimate_cumulative_traffic(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct flights and samples from ``daily_traffic`` rows."""
    # There is one row per calendar day, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("ingest_day")
    sketch_cols = ("flights", "samples")
    unions = {
        f"{name}_to_date": theta_union_agg(name, SKETCH_BITS) for name in sketch_cols
    }
    return daily_sketches.select(
        "ingest_day",
        "received",
        *(theta_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            theta_sketch_estimate(unions[name].over(cumulative_window)).alias(name)
            for name in unions
        ),
    )


def sample_windows_by_flags(
    features: DataFrame, per_group: int = 200, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``per_group`` windows per flag combination.

    Stratifying keeps rare combinations represented, and ordering by a hash of the window key makes
    the sample deterministic. Spark also applies the limit within each input partition, so only the
    top-ranked rows of each are shuffled.
    """
    flags = ["emi_spike", "perf_anomaly"]
    output_cols = (*WINDOW_KEY, "emi_avg", "roll_jitter")
    windows = features.filter(is_finite("emi_avg") & is_finite("roll_jitter")).select(
        *(is_true(flag).alias(flag) for flag in flags), *output_cols
    )
    window_spec = Window.partitionBy(*flags).orderBy("lot", *WINDOW_KEY)
    return (
        windows.withColumn("lot", xxhash64(lit(seed), *WINDOW_KEY))
        .withColumn("pick_no", row_number().over(window_spec))
        .filter(col("pick_no") <= per_group)
        .join(
            windows.groupBy(*flags).agg(count("*").alias("group_windows")),
            flags,
            "left",
        )
        .select(*flags, "pick_no", "group_windows", *output_cols)
    )


def run_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide percentiles of gyro noise, EMI and jitter."""
    return estimate_window_quantiles(read_telemetry(spark, data_dir))


def run_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of sample arrival delay."""
    return estimate_arrival_delay(read_telemetry(spark, data_dir))


def run_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sketches and use them to estimate distinct flight and sample counts."""
    table = Lake.scratch(spark, DAILY_TRAFFIC).table(DAILY_TRAFFIC)
    table.upsert(daily_traffic(read_telemetry(spark, data_dir)), ["ingest_day"])
    return estimate_cumulative_traffic(table.read())


def run_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, deterministic sample of windows for plotting EMI against jitter."""
    return sample_windows_by_flags(run_window_features(spark, data_dir))
