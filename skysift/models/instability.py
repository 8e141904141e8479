"""Predict imminent flight instability from interference and recent motion."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    pmod,
    stddev_pop,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.numeric import finite, is_true, turn
from skysift.models.fitting import HOLDOUT_FROM, fit_classifier, load_model, save_model
from skysift.operators.features import exceeds_jitter_limit
from skysift.operators.samples import filter_valid_flight_time
from skysift.operators.timeline import with_bounded_window_columns
from skysift.operators.windows import aggregate_by_window, window_ms
from skysift.schema import ATTITUDE, FLIGHT_KEY, GYROSCOPE, WINDOW_KEY
from skysift.sources.dataset import read_telemetry
from skysift.storage.lake import Lake
from skysift.storage.scratch import materialize

MODEL = "instability"

_SPREAD_CHANNELS = (*ATTITUDE, *GYROSCOPE, "mx", "cmd_ail")
FEATURES = (
    "emi",
    "emi_late",
    "emi_recent",
    "roll_recent",
    "from_north",
    *(f"{channel}_spread" for channel in _SPREAD_CHANNELS),
)


def instability_examples(
    samples: DataFrame,
    rules: Rules = RULES,
    horizon_ms: int = 200,
    lookback_ms: int = 300,
) -> DataFrame:
    """Build per-window features, labelled by whether the window ``horizon_ms`` later is anomalous.

    Features use only the current window and the preceding ``lookback_ms``. ``label`` is null if
    the flight has no window at the horizon.
    """
    emi = finite("emi_noise")
    in_second_half = pmod("timestamp", lit(rules.window_ms)) >= rules.window_ms / 2
    jitter = greatest(*map(stddev_pop, ATTITUDE))
    windows = aggregate_by_window(
        filter_valid_flight_time(samples),
        is_true(exceeds_jitter_limit(jitter, rules)).alias("anomaly"),
        avg(emi).alias("emi"),
        coalesce(avg(when(in_second_half, emi)), avg(emi)).alias("emi_late"),
        # A heading about to wrap around at north will register as yaw jitter.
        log1p(F.min(F.abs(turn(finite("yaw"))))).alias("from_north"),
        *(
            log1p(finite(stddev_pop(name))).alias(f"{name}_spread")
            for name in _SPREAD_CHANNELS
        ),
        rules=rules,
    )

    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        lookback_frame = window_spec.rangeBetween(-lookback_ms, 0)
        return {
            "emi_recent": avg("emi").over(lookback_frame),
            "roll_recent": avg("roll_spread").over(lookback_frame),
            "label": F.max("anomaly").over(
                window_spec.rangeBetween(horizon_ms, horizon_ms)
            ),
        }

    windows = windows.withColumn("window_ms", window_ms())
    examples = with_bounded_window_columns(
        windows, FLIGHT_KEY, "window_ms", build_window_columns, lookback_ms, horizon_ms
    )
    return examples.select(*WINDOW_KEY, "label", *FEATURES)


def train_instability(examples: DataFrame) -> PipelineModel:
    """Fit the scaler and classifier on the labelled examples."""
    return fit_classifier(
        examples.filter("label IS NOT NULL"), FEATURES, "label", penalty=0.001
    )


def predict_instability(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each example's label and predicted ``probability`` of instability."""
    return model.transform(examples).select(*WINDOW_KEY, "label", "probability")


def run_predict_instability(
    spark: SparkSession, data_dir: str, holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Train on windows before ``holdout_from`` and score the rest with the saved model."""
    examples = instability_examples(read_telemetry(spark, data_dir)).filter(
        "label IS NOT NULL"
    )
    examples = materialize(examples, "instability-examples")
    lake = Lake.scratch(spark, MODEL)
    is_train = col("window_start") < lit(holdout_from).cast("timestamp")
    save_model(train_instability(examples.filter(is_train)), lake, MODEL)
    return predict_instability(examples.filter(~is_train), load_model(lake, MODEL))
