"""Per-flight summaries of quality scores, and checks for data issues that the scores miss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    row_number,
    stddev_pop,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import fraction_true
from skysift.functions.time import SECOND_MS
from skysift.operators.quality import (
    any_missing,
    run_scored_windows,
    score_windows,
    with_quality_score,
)
from skysift.operators.timeline import with_bounded_window_columns
from skysift.operators.windows import (
    exact_window_ms,
    ensure_window_ms,
    aggregate_by_window,
)
from skysift.schema import ACCELEROMETER, FLIGHT_KEY, GYROSCOPE
from skysift.sources.dataset import read_telemetry


def compute_score_distribution(scored: DataFrame) -> DataFrame:
    """Count windows per flight and quality score, for use in a histogram."""
    return scored.groupBy("flight_id", "qc_score").agg(count("*").alias("windows"))


def compute_quality_rates(scored: DataFrame) -> DataFrame:
    """Compute the fractions of complete, noisy and EMI-contaminated windows per flight."""
    return scored.groupBy("flight_id").agg(
        count("*").alias("windows"),
        fraction_true(col("qc_missing_ok") == 1).alias("complete_rate"),
        fraction_true(col("qc_noise_ok") == 0).alias("noisy_rate"),
        fraction_true(col("qc_emi_ok") == 0).alias("emi_rate"),
    )


def worst_flights(
    scored: DataFrame, top_n: int = 20, min_windows: int = 10
) -> DataFrame:
    """Return the ``top_n`` flights by lowest mean score, requiring ``min_windows`` windows each."""
    sort_order = [asc("qc_avg"), desc("windows"), asc("flight_id")]
    return (
        scored.filter("flight_id IS NOT NULL")
        .groupBy("flight_id")
        .agg(
            count("*").alias("windows"),
            avg("qc_score").alias("qc_avg"),
            F.max("emi_max").alias("emi_peak"),
        )
        .filter(col("windows") >= min_windows)
        .orderBy(*sort_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def compute_dropout_aware_quality(
    scored: DataFrame, rules: Rules = RULES, max_dropout_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Rescore each flight to include complete dropouts, which produce no scored windows.

    Each empty window in a dropout scores 0 in ``qc_avg_strict``. A gap longer than
    ``max_dropout_ms`` is treated as a pause in transmission and ignored.
    """
    windows = with_bounded_window_columns(
        ensure_window_ms(scored).select("flight_id", "window_ms", "qc_score"),
        FLIGHT_KEY,
        "window_ms",
        lambda window_spec: {"previous_ms": lag("window_ms").over(window_spec)},
        back_ms=max_dropout_ms + rules.window_ms,
    )
    gap_ms = col("window_ms") - col("previous_ms") - rules.window_ms
    dropout_ms = when(gap_ms <= max_dropout_ms, gap_ms).otherwise(0)
    empty_window_count = (F.sum(dropout_ms) / rules.window_ms).cast("long")
    return windows.groupBy("flight_id").agg(
        count("*").alias("windows"),
        count_if(dropout_ms > 0).alias("dropouts"),
        empty_window_count.alias("empty_windows"),
        F.max(dropout_ms).alias("longest_dropout_ms"),
        avg("qc_score").alias("qc_avg"),
        (F.sum("qc_score") / (count("*") + empty_window_count)).alias("qc_avg_strict"),
    )


def compare_score_to_rules(samples: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count each flight's windows with a perfect score, and how many of those are suspect.

    A window is suspect if it has rows with missing inertial readings, lacks a noise or EMI
    measurement, or passes the completeness check only because of duplicate samples.
    """
    windows = aggregate_by_window(
        samples,
        count("*").alias("count"),
        stddev_pop("gx").alias("gx_std"),
        F.max("emi_noise").alias("emi_max"),
        bool_or(any_missing(ACCELEROMETER + GYROSCOPE)).alias("has_nulls"),
        count_distinct("timestamp", isnull("seq"), coalesce("seq", lit(0))).alias(
            "unique"
        ),
        rules=rules,
    )
    is_perfect = col("qc_score") == rules.full_score
    has_nulls = col("has_nulls")
    is_unmeasured = col("gx_std").isNull() | col("emi_max").isNull()
    has_too_few_distinct = col("unique") < rules.min_samples
    return (
        with_quality_score(windows, rules)
        .groupBy("flight_id")
        .agg(
            count_if(is_perfect).alias("perfect"),
            count_if(is_perfect & has_nulls).alias("with_nulls"),
            count_if(is_perfect & is_unmeasured).alias("unmeasured"),
            count_if(is_perfect & has_too_few_distinct).alias("padded"),
            count_if(
                is_perfect & (has_nulls | is_unmeasured | has_too_few_distinct)
            ).alias("suspect"),
        )
    )


def run_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of windows per flight and quality score."""
    return compute_score_distribution(run_scored_windows(spark, data_dir))


def run_quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fractions of complete, noisy and EMI-contaminated windows per flight."""
    return compute_quality_rates(run_scored_windows(spark, data_dir))


def run_worst_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 flights with the lowest mean quality score, and their peak EMI."""
    return worst_flights(run_scored_windows(spark, data_dir))


def run_dropout_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report complete dropouts and the dropout-adjusted quality score per flight."""
    samples = read_telemetry(spark, data_dir)
    return compute_dropout_aware_quality(
        score_windows(samples, RULES, exact_window_ms())
    )


def run_score_versus_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report perfect scores that mask missing readings or duplicates, per flight."""
    return compare_score_to_rules(read_telemetry(spark, data_dir))
