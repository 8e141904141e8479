"""Predict whether an aircraft needs repair from a flight's vibration and servo behaviour."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    log,
    stddev_samp,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import TOLERANCE, finite
from skysift.models.fitting import HOLDOUT_FROM, fit_classifier, load_model, save_model
from skysift.reports.fleet import get_latest_log_entries
from skysift.schema import ACCELEROMETER, COMMANDS, GYROSCOPE
from skysift.sources.dataset import read_table, read_telemetry
from skysift.storage.lake import Lake
from skysift.storage.scratch import materialize

MODEL = "maintenance"

_WEAR_CHANNELS = ACCELEROMETER + GYROSCOPE + COMMANDS
FEATURES = ("emi", *(f"{channel}_shake" for channel in _WEAR_CHANNELS))


def compute_wear_features(
    samples: DataFrame, rules: Rules = RULES, min_readings: int = 3
) -> DataFrame:
    """Compute each flight's mean interference and within-window vibration per channel.

    Short windows separate vibration from manoeuvres. Vibration is averaged on a log scale so that
    a few gusts or glitches do not dominate, and excludes windows with a frozen sensor.
    Interference is included so that the model can control for the vibration it causes.
    """

    def compute_vibration(channel: str) -> Column:
        stddev = finite(stddev_samp(channel))
        is_valid = (count(channel) >= min_readings) & (stddev > TOLERANCE)
        return when(is_valid, log(stddev)).alias(f"{channel}_shake")

    # Null timestamps map to a null window, which adds no features but keeps the flight in the output.
    window = call_function("div", col("timestamp"), lit(rules.window_ms)).alias(
        "window"
    )
    return (
        samples.groupBy("flight_id", window)
        .agg(
            avg(finite("emi_noise")).alias("emi"),
            *map(compute_vibration, _WEAR_CHANNELS),
        )
        .groupBy("flight_id")
        .agg(
            *(
                avg(when(isnotnull("window"), col(name))).alias(name)
                for name in FEATURES
            )
        )
    )


def maintenance_examples(samples: DataFrame, flight_log: DataFrame) -> DataFrame:
    """Join wear features to the timestamp and inspection result of each flight's latest log entry."""
    entries = get_latest_log_entries(flight_log, "logged_ts", "fault_found")
    return compute_wear_features(samples).join(entries, "flight_id")


def train_maintenance(examples: DataFrame) -> PipelineModel:
    """Fit the scaler and classifier on the inspected flights."""
    inspected = examples.filter("fault_found IS NOT NULL")
    return fit_classifier(inspected, FEATURES, "fault_found", penalty=0.02)


def predict_maintenance(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each flight's inspection result and predicted fault probability (``risk``)."""
    return model.transform(examples).selectExpr(
        "flight_id", "fault_found", "probability AS risk"
    )


def run_predict_maintenance(
    spark: SparkSession, data_dir: str, holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Train on flights logged before ``holdout_from`` and score later ones with the saved model."""
    flight_log = read_table(spark, data_dir, "flight_log")
    examples = maintenance_examples(read_telemetry(spark, data_dir), flight_log)
    examples = materialize(examples, "maintenance-examples")
    lake = Lake.scratch(spark, MODEL)
    is_train = col("logged_ts") < lit(holdout_from).cast("timestamp")
    save_model(train_maintenance(examples.filter(is_train)), lake, MODEL)
    return predict_maintenance(examples.filter(~is_train), load_model(lake, MODEL))
