"""Identify recurring interference sources by clustering episode features.

A transmitter, a power line and a failing motor controller differ in the duration and evenness of
their interference, and in their effect on the radio and compass. Episodes from all flights are
clustered on these features, and the clusters are then counted per flying site.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    least,
    stddev_pop,
    upper,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import finite, is_finite, magnitude
from skysift.functions.time import utc_day
from skysift.models.fitting import with_clusters
from skysift.operators.samples import filter_valid_flight_time
from skysift.operators.windows import aggregate_by_window
from skysift.reports.fleet import get_latest_log_entries
from skysift.reports.incidents import merge_spike_windows
from skysift.schema import MAGNETOMETER
from skysift.sources.dataset import read_table, read_telemetry
from skysift.storage.lake import Lake
from skysift.storage.scratch import materialize

MODEL = "interference_signatures"

# Signal strength, magnetic field strength and the field's standard deviation within a window.
_EFFECTS = ("rssi", "field", "field_noise")
TRAITS = ("emi_peak", "evenness", *(f"{effect}_change" for effect in _EFFECTS))
FEATURES = (*TRAITS, "log_duration")


def compute_episode_features(samples: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute each spike episode's shape and its effects relative to the flight's non-spike windows.

    ``evenness`` is the mean-to-peak interference ratio: near 1 for a plateau and lower for a pulse.
    """
    field = finite(magnitude(*MAGNETOMETER))
    windows = aggregate_by_window(
        filter_valid_flight_time(samples).filter(is_finite("emi_noise")),
        F.max("emi_noise").alias("emi_max"),
        avg("emi_noise").alias("emi"),
        (F.max("emi_noise") > rules.spike_level).alias("emi_spike"),
        avg(finite("rssi")).alias("rssi"),
        avg(field).alias("field"),
        stddev_pop(field).alias("field_noise"),
        rules=rules,
    )
    windows = materialize(windows, "interference-windows")
    baseline = windows.filter("NOT emi_spike").groupBy("flight_id")
    baseline = baseline.agg(
        *(avg(effect).alias(f"{effect}_calm") for effect in _EFFECTS)
    )

    aggregations = {"emi_peak": (F.max, col("emi_max"))}
    for name in ("emi", *_EFFECTS):
        aggregations[f"{name}_sum"] = (F.sum, col(name))
        aggregations[f"{name}_count"] = (F.sum, col(name).isNotNull().cast("int"))
    change_exprs = [
        f"try_divide({e}_sum, {e}_count) - {e}_calm AS {e}_change" for e in _EFFECTS
    ]
    return (
        merge_spike_windows(windows, aggregations)
        .join(baseline, "flight_id", "left")
        .selectExpr(
            "flight_id",
            "timestamp_millis(start_ms) AS episode_start",
            "end_ms - start_ms AS duration_ms",
            "ln(end_ms - start_ms) AS log_duration",
            "emi_peak",
            "emi_sum / emi_count / emi_peak AS evenness",
            *change_exprs,
        )
    )


def interference_signatures(
    episodes: DataFrame,
    flight_log: DataFrame,
    lake: Lake,
    signatures: int = 5,
    min_repeats: int = 2,
) -> DataFrame:
    """Return occurrence counts, mean features and a recurrence flag per site and signature.

    A signature is ``recurring`` at a known site if it occurs there in at least ``min_repeats``
    flights, on at least as many days. Its ``lift`` is its share of the site's episodes divided by
    its share of all episodes; a value well above 1 suggests that the source is at the site.
    """
    signature_stats = (
        with_clusters(
            materialize(episodes, "episodes"), FEATURES, signatures, lake, MODEL
        )
        .join(_get_flight_sites(flight_log), "flight_id", "left")
        .groupBy("site", col("cluster").alias("signature"))
        .agg(
            count("*").alias("episodes"),
            count_distinct("flight_id").alias("flights"),
            count_distinct(utc_day("episode_start")).alias("days"),
            *(avg(name).alias(name) for name in ("duration_ms", *TRAITS)),
        )
    )
    # There is now one row per site and signature, so these window partitions are small.
    site_total, signature_total, grand_total = (
        F.sum("episodes").over(Window.partitionBy(*keys))
        for keys in (["site"], ["signature"], [])
    )
    return signature_stats.withColumns(
        {
            "site_share": col("episodes") / site_total,
            "lift": (col("episodes") / site_total) / (signature_total / grand_total),
            "recurring": col("site").isNotNull()
            & (least("flights", "days") >= min_repeats),
        }
    )


def _get_flight_sites(flight_log: DataFrame) -> DataFrame:
    """Return each flight's site, matching names case-insensitively as they are entered by hand."""
    site_key = upper("site").alias("name")
    canonical_sites = flight_log.groupBy(site_key).agg(F.max("site").alias("site"))
    flights = get_latest_log_entries(flight_log, "site").select("flight_id", site_key)
    return flights.join(canonical_sites, "name").drop("name")


def run_interference_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a dataset's interference signatures by site and flag the recurring ones."""
    episodes = compute_episode_features(read_telemetry(spark, data_dir))
    flight_log = read_table(spark, data_dir, "flight_log")
    return interference_signatures(episodes, flight_log, Lake.scratch(spark, MODEL))
