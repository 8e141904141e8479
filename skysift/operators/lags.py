"""Cross-correlation of time series over a range of lags."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, collect_list, explode, struct

from skysift.functions.correlation import pair_moments, pearson
from skysift.operators.timeline import with_bounded_window_columns
from skysift.schema import FLIGHT_KEY


def compute_lagged_correlations(
    series: DataFrame,
    time_col: str,
    pairs: Mapping[str, tuple[str, str]],
    min_lag_ms: int,
    max_lag_ms: int,
) -> DataFrame:
    """Return ``pair, lag_ms, pairs, corr`` for each flight, named (cause, effect) pair and lag.

    ``series`` must have at most one row per flight and point of a regular time grid, so each row
    has at most one match per lag. Lags are time offsets, so a missing row produces no pair. Rows
    are matched and partially aggregated within time slices; the exploded pairs are never shuffled.
    """
    effects = struct(time_col, *{effect: None for _, effect in pairs.values()})

    def collect_lagged_effects(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "later": collect_list(effects).over(
                window_spec.rangeBetween(min_lag_ms, max_lag_ms)
            )
        }

    lag = (col("later")[time_col] - col(time_col)).cast("int").alias("lag_ms")
    moments = [
        pair_moments(cause, col("later")[effect]).alias(name)
        for name, (cause, effect) in pairs.items()
    ]
    return (
        with_bounded_window_columns(
            series,
            FLIGHT_KEY,
            time_col,
            collect_lagged_effects,
            max(0, -min_lag_ms),
            max(0, max_lag_ms),
        )
        .withColumn("later", explode("later"))
        .groupBy("flight_id", lag)
        .agg(*moments)
        .unpivot(["flight_id", "lag_ms"], list(pairs), "pair", "moments")
        .select(
            "flight_id",
            "pair",
            "lag_ms",
            "moments.pairs",
            pearson("moments").alias("corr"),
        )
        .filter("pairs > 0")
    )
