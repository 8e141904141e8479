"""Reports joining telemetry with operator reference data: flight log and sensor calibrations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    grouping,
    lead,
    lit,
    max_by,
    nvl2,
    struct,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import is_finite, is_true
from skysift.functions.time import floor_epoch_ms
from skysift.operators.joins import broadcast_if_small
from skysift.operators.quality import run_scored_windows
from skysift.operators.samples import filter_valid_flight_time
from skysift.sources.dataset import read_table, read_telemetry


def get_latest_log_entries(flight_log: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` from each flight's latest entry. Corrections have a higher ``entry_id``."""
    latest_entry = max_by(struct(*fields), "entry_id").alias("entry")
    return (
        flight_log.groupBy("flight_id").agg(latest_entry).select("flight_id", "entry.*")
    )


def compare_fleet(
    scored_windows: DataFrame, flight_log: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Aggregate quality and EMI metrics per aircraft, per site and for the whole fleet.

    ``qc_avg`` weights windows equally, while ``flight_qc_avg`` weights flights equally. Flights
    missing from the log are grouped under a null aircraft and a null site.
    """
    flight_stats = scored_windows.groupBy("flight_id").agg(
        count("*").alias("windows"),
        F.sum("qc_score").alias("points"),
        count_if(col("emi_max") > rules.spike_level).alias("spikes"),
    )
    log_entries = get_latest_log_entries(flight_log, "aircraft_id", "site")
    scope = (
        when(grouping("aircraft_id") == 0, "aircraft")
        .when(grouping("site") == 0, "site")
        .otherwise("fleet")
    )
    aggregations = {
        "flights": count("*"),
        "windows": F.sum("windows"),
        "qc_avg": F.sum("points") / F.sum("windows"),
        "flight_qc_avg": avg(col("points") / col("windows")),
        "spike_rate": F.sum("spikes") / F.sum("windows"),
    }
    return (
        flight_stats.join(log_entries, "flight_id", "left")
        .groupingSets([["aircraft_id"], ["site"], []], "aircraft_id", "site")
        .agg(
            scope.alias("scope"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
        )
        .select("scope", "aircraft_id", "site", *aggregations)
    )


def calibration_periods(calibrations: DataFrame) -> DataFrame:
    """Return each aircraft's non-overlapping ``[from_ms, until_ms)`` periods with gain and bias."""
    # Sample timestamps have millisecond precision, so round valid_from up to a whole millisecond.
    from_ms = expr(
        "unix_millis(valid_from) + int(pmod(unix_micros(valid_from), 1000) > 0)"
    )
    window_spec = Window.partitionBy("aircraft_id").orderBy(
        "valid_from", "calibration_id"
    )
    return calibrations.select(
        "aircraft_id",
        from_ms.alias("from_ms"),
        lead(from_ms).over(window_spec).alias("until_ms"),
        coalesce("gain", lit(1.0)).alias("gain"),
        coalesce("bias", lit(0.0)).alias("bias"),
    ).filter("until_ms IS NULL OR until_ms > from_ms")


def compute_calibrated_emi(
    samples: DataFrame,
    flight_log: DataFrame,
    calibrations: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute each flight's peak EMI and spike window count, both raw and calibrated.

    A point-in-time join applies the aircraft's calibration in effect at each sample's timestamp.
    Calibration is linear, so a window's min and max readings determine its calibrated peak, and
    samples are pre-aggregated to those before any shuffle. A window is split into segments if a
    calibration starts within it.
    """
    periods = broadcast_if_small(
        calibration_periods(calibrations), "calibration-periods"
    )
    aircraft = broadcast_if_small(
        get_latest_log_entries(flight_log, "aircraft_id"), "aircraft"
    )
    segment_start = col("piece_ms")
    join_condition = (
        (col("aircraft_id") == col("owner"))
        & (segment_start >= col("from_ms"))
        & ~is_true(segment_start >= col("until_ms"))
    )
    calibrated_bounds = [
        col("gain") * col(bound) + col("bias") for bound in ("low", "high")
    ]
    return (
        _aggregate_window_segments(samples, periods, rules)
        .join(aircraft, "flight_id", "left")
        .join(periods.withColumnRenamed("aircraft_id", "owner"), join_condition, "left")
        .groupBy("flight_id", "window_ms")
        .agg(
            F.sum("rows").alias("samples"),
            F.sum(nvl2("owner", "rows", lit(0))).alias("calibrated"),
            F.max("high").alias("raw"),
            F.max(coalesce(greatest(*calibrated_bounds), "high")).alias("level"),
        )
        .groupBy("flight_id")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("calibrated").alias("calibrated"),
            F.max("raw").alias("emi_peak_raw"),
            F.max("level").alias("emi_peak"),
            count_if(col("raw") > rules.spike_level).alias("spikes_raw"),
            count_if(col("level") > rules.spike_level).alias("spikes"),
        )
    )


def _aggregate_window_segments(
    samples: DataFrame, periods: DataFrame, rules: Rules
) -> DataFrame:
    """Split windows at every period start and return each segment's EMI count, min and max."""
    periods_by_window = periods.groupBy(
        floor_epoch_ms("from_ms", rules.window_ms).alias("window_ms")
    )
    boundaries = periods_by_window.agg(collect_set("from_ms").alias("cuts"))
    latest_boundary = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("timestamp"))
    )
    return (
        filter_valid_flight_time(samples)
        .filter(is_finite("emi_noise"))
        .withColumn("window_ms", floor_epoch_ms("timestamp", rules.window_ms))
        .join(boundaries, "window_ms", "left")
        .groupBy(
            "flight_id",
            "window_ms",
            coalesce(latest_boundary, "window_ms").alias("piece_ms"),
        )
        .agg(
            count("*").alias("rows"),
            F.min("emi_noise").alias("low"),
            F.max("emi_noise").alias("high"),
        )
    )


def run_fleet_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data quality and EMI across aircraft and sites, with fleet-wide totals."""
    flight_log = read_table(spark, data_dir, "flight_log")
    return compare_fleet(run_scored_windows(spark, data_dir), flight_log)


def run_calibrated_emi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount each flight's EMI spikes using calibrated readings."""
    return compute_calibrated_emi(
        read_telemetry(spark, data_dir),
        read_table(spark, data_dir, "flight_log"),
        read_table(spark, data_dir, "emi_calibrations"),
    )
