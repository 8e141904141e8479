"""Track each flight's background interference to distinguish surges from sustained high levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, timestamp_millis

from skysift.config import RULES, Rules
from skysift.functions.numeric import is_finite, is_true
from skysift.functions.time import SECOND_MS
from skysift.operators.fading import with_exponential_average
from skysift.operators.samples import filter_valid_time
from skysift.operators.windows import aggregate_by_window, window_ms
from skysift.schema import FLIGHT_KEY
from skysift.sources.dataset import read_telemetry


def smooth_emi(
    samples: DataFrame,
    rules: Rules = RULES,
    decay_ms: int = SECOND_MS,
    surge_threshold: float = 0.3,
) -> DataFrame:
    """Return each window's mean interference, its exponential moving average and a surge flag."""
    valid_samples = filter_valid_time(samples).filter(is_finite("emi_noise"))
    windows = aggregate_by_window(
        valid_samples, avg("emi_noise").alias("emi"), rules=rules
    )
    series = windows.select("flight_id", window_ms(), "emi")
    return with_exponential_average(
        series, FLIGHT_KEY, "window_ms", "emi", decay_ms
    ).select(
        "flight_id",
        timestamp_millis("window_ms").alias("window_start"),
        col("emi").alias("emi_avg"),
        col("average").alias("emi_smooth"),
        is_true(col("emi") - col("average_before") > surge_threshold).alias("surge"),
    )


def run_smooth_emi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the interference of each flight in a dataset and flag surges."""
    return smooth_emi(read_telemetry(spark, data_dir))
