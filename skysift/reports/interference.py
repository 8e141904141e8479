"""Reports on the correlation between electromagnetic interference (EMI) and jitter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.correlation import pair_moments, pearson, slope
from skysift.functions.numeric import (
    DECIMALS,
    finite,
    is_finite,
    is_true,
    fraction_true,
)
from skysift.operators.features import (
    attitude_moments,
    jitter_column_name,
    run_window_features,
    window_features,
)
from skysift.operators.lags import compute_lagged_correlations
from skysift.operators.quality import any_missing, is_too_noisy
from skysift.operators.ranks import Quantile, with_mean_ranks, with_quantiles
from skysift.operators.windows import (
    exact_window_ms,
    ensure_window_ms,
    aggregate_by_window,
)
from skysift.schema import ACCELEROMETER, ATTITUDE, COMMANDS, FLIGHT_KEY, GYROSCOPE
from skysift.sources.dataset import read_telemetry
from skysift.storage.scratch import materialize


def compute_correlation_heatmap(features: DataFrame) -> DataFrame:
    """Compute the EMI-jitter correlation per flight and attitude axis, for a heatmap."""
    return (
        features.groupBy("flight_id")
        .agg(*attitude_moments())
        .unpivot("flight_id", list(ATTITUDE), "axis", "moments")
        .select("flight_id", "axis", "moments.pairs", pearson("moments").alias("corr"))
    )


def compute_anomaly_given_emi(features: DataFrame) -> DataFrame:
    """Compute each flight's anomaly probability in windows with and without an EMI spike."""
    is_spike = is_true("emi_spike")
    is_anomaly = is_true("perf_anomaly")
    return features.groupBy("flight_id").agg(
        count("*").alias("windows"),
        count_if(is_spike).alias("spike_windows"),
        count_if(is_spike & is_anomaly).alias("both_windows"),
        avg(when(is_spike, is_anomaly.cast("int"))).alias("p_anomaly_given_emi"),
        avg(when(~is_spike, is_anomaly.cast("int"))).alias("p_anomaly_without_emi"),
    )


def compute_servo_emi_correlation(features: DataFrame) -> DataFrame:
    """Compute the EMI-jitter correlation and regression slope per flight and control surface."""
    moments = [
        pair_moments(finite("emi_avg"), finite(jitter_column_name(command))).alias(
            command
        )
        for command in COMMANDS
    ]
    return (
        features.groupBy("flight_id")
        .agg(*moments)
        .unpivot("flight_id", list(COMMANDS), "channel", "moments")
        .select(
            "flight_id",
            "channel",
            "moments.pairs",
            col("moments.mean_y").alias("jitter_avg"),
            pearson("moments").alias("corr"),
            slope("moments").alias("slope"),
        )
    )


def compute_lagged_emi_correlation(
    features: DataFrame, min_lag_ms: int = -500, max_lag_ms: int = 1000
) -> DataFrame:
    """Compute the cross-correlation of EMI and roll jitter per flight and lag.

    A peak at a positive lag indicates that jitter lags EMI.
    """
    series = ensure_window_ms(features).select(
        "flight_id",
        "window_ms",
        finite("emi_avg").alias("emi"),
        finite("roll_jitter").alias("roll"),
    )
    pairs = {"roll": ("emi", "roll")}
    return compute_lagged_correlations(
        series, "window_ms", pairs, min_lag_ms, max_lag_ms
    ).drop("pair")


def compute_trusted_emi_correlation(
    samples: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Correlate EMI with roll jitter (Pearson and Spearman) over each flight's trusted windows.

    A trusted window has enough samples, no missing inertial readings and low gyro noise. High EMI
    does not disqualify a window, because it is the variable under study.
    """
    emi = avg("emi_noise")
    jitter = stddev_pop("roll")
    is_trusted = (
        (count("*") >= rules.min_samples)
        & ~bool_or(any_missing(ACCELEROMETER + GYROSCOPE))
        & ~is_too_noisy(stddev_pop("gx"), rules)
        & is_finite(emi)
        & is_finite(jitter)
    )
    aggregations = when(is_trusted, emi).alias("emi"), when(is_trusted, jitter).alias(
        "jitter"
    )
    windows = aggregate_by_window(samples, *aggregations, rules=rules)
    windows = materialize(
        windows.select("flight_id", "emi", "jitter"), "trusted-windows"
    )
    rounded = windows.withColumns(
        {"x": F.round("emi", DECIMALS), "y": F.round("jitter", DECIMALS)}
    )
    pearson_corr = pearson("values")
    return (
        with_mean_ranks(rounded, FLIGHT_KEY, ["x", "y"])
        .groupBy("flight_id")
        .agg(
            count("*").alias("windows"),
            pair_moments("emi", "jitter").alias("values"),
            pair_moments("x_rank", "y_rank").alias("ranks"),
        )
        .select(
            "flight_id",
            "windows",
            col("values.pairs").alias("trusted"),
            pearson_corr.alias("pearson"),
            when(pearson_corr.isNotNull(), pearson("ranks")).alias("spearman"),
        )
    )


def compute_jitter_by_emi_band(features: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute the fleet-wide anomaly rate and exact roll jitter percentiles per EMI band."""
    band = floor(
        least(greatest(col("emi_max") * num_bands, lit(0)), lit(num_bands - 1))
    )
    windows = features.filter(is_finite("emi_max")).select(
        band.cast("int").alias("emi_band"),
        "flight_id",
        "perf_anomaly",
        finite("roll_jitter").alias("jitter"),
    )
    percentiles = {"roll_jitter_p50": Quantile(50), "roll_jitter_p95": Quantile(95)}
    return (
        with_quantiles(
            materialize(windows, "banded-windows"), ["emi_band"], "jitter", percentiles
        )
        .groupBy("emi_band")
        .agg(
            count("*").alias("windows"),
            # Wrap in a struct so that a null flight_id is counted as one distinct value.
            count_distinct(struct("flight_id")).alias("flights"),
            fraction_true(col("perf_anomaly")).alias("anomaly_rate"),
            *(F.max(name).alias(name) for name in percentiles),
        )
    )


def get_top_jitter_windows(features: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each flight's ``top_n`` windows, ranked by the greater of roll and pitch jitter.

    Spark also applies the limit within each input partition, so few rows are shuffled.
    """
    window_spec = Window.partitionBy("flight_id").orderBy(desc("level"), "window_start")
    return (
        features.withColumn(
            "shake", greatest(finite("roll_jitter"), finite("pitch_jitter"))
        )
        .filter("shake IS NOT NULL")
        .withColumn("level", F.round("shake", DECIMALS))
        .withColumn("place", row_number().over(window_spec))
        .filter(col("place") <= top_n)
        .select("flight_id", "place", "window_start", "shake", "emi_avg")
    )


def run_correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the EMI-jitter correlation per flight and attitude axis."""
    return compute_correlation_heatmap(run_window_features(spark, data_dir))


def run_anomaly_given_emi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flight's anomaly probability with and without an EMI spike."""
    return compute_anomaly_given_emi(run_window_features(spark, data_dir))


def run_servo_emi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate EMI with jitter in each flight's aileron, elevator and rudder commands."""
    return compute_servo_emi_correlation(run_window_features(spark, data_dir))


def run_lagged_emi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between EMI and roll jitter at each time lag."""
    samples = read_telemetry(spark, data_dir)
    return compute_lagged_emi_correlation(
        window_features(samples, RULES, exact_window_ms())
    )


def run_trusted_emi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate EMI with roll jitter in the windows that pass the quality rules."""
    return compute_trusted_emi_correlation(read_telemetry(spark, data_dir))


def run_jitter_by_emi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet-wide jitter and anomaly rate per EMI band."""
    return compute_jitter_by_emi_band(run_window_features(spark, data_dir))


def run_worst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five highest-jitter windows of each flight."""
    return get_top_jitter_windows(run_window_features(spark, data_dir))
