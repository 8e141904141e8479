"""Alerts on sustained poor data quality, with hysteresis to prevent flapping.

Enough consecutive poor windows set the target alert state (``call``) to open, and enough perfect
windows set it to closed. A change in that state is a transition. Each time slice of a flight is
evaluated independently first; only the few boundary windows are then re-evaluated per flight.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lead,
    lit,
    row_number,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skysift.config import RULES
from skysift.operators.joins import null_safe_join
from skysift.operators.skew import SLICE_COL
from skysift.operators.timeline import (
    last_non_null_before,
    slice_window_spec,
    time_slice_id,
)
from skysift.schema import FLIGHT_KEY, WINDOW_KEY
from skysift.session import run_concurrently
from skysift.storage.lake import QC_WINDOWED, Lake
from skysift.storage.scratch import cached
from skysift.streaming.gold import with_upstream_scoring
from skysift.streaming.job import CATCH_UP, Pace, StreamJob
from skysift.streaming.replay import replay_and_read_table

QUALITY_ALERTS = "quality_alerts"


@dataclass(frozen=True)
class Hysteresis:
    """Consecutive windows required to raise an alert (scores below ``good_score``) or clear it."""

    raise_after: int = 3
    clear_after: int = 5
    good_score: int = RULES.full_score

    @property
    def memory(self) -> int:
        """The lookback: how many preceding windows the target alert state can depend on."""
        return max(self.raise_after, self.clear_after, 2) - 1

    def call(self, window_spec: WindowSpec) -> Column:
        """Return the target alert state: true to raise, false to clear, or null for no change."""

        def is_sustained(condition: Column, num_windows: int) -> Column:
            return (
                count_if(condition).over(window_spec.rowsBetween(1 - num_windows, 0))
                == num_windows
            )

        is_poor = col("qc_score") < self.good_score
        should_raise = is_sustained(is_poor, self.raise_after)
        should_clear = is_sustained(~is_poor, self.clear_after)
        return when(should_raise, True).when(should_clear, False)


def start_quality_alerts(
    lake: Lake, pace: Pace = CATCH_UP, hysteresis: Hysteresis = Hysteresis()
) -> StreamingQuery:
    """Stream ``qc_windowed`` and append a row whenever a flight's alert is raised or cleared.

    Data gaps do not reset a streak, so each flight's last few windows stay in state indefinitely.
    """
    job = StreamJob(lake, QUALITY_ALERTS, pace)
    alerts = lake.live(QUALITY_ALERTS)
    state_table = job.carried("last_windows")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_evaluate_slices(batch, hysteresis)) as windows:
            if state_table.exists(before=batch_id):
                flight_ids = windows.select("flight_id")
                previous_state = null_safe_join(
                    state_table.read(batch_id), flight_ids, FLIGHT_KEY, "left_semi"
                )
                previous_windows = previous_state.select("flight_id", inline("windows"))
                windows = windows.unionByName(
                    previous_windows, allowMissingColumns=True
                )
            evaluated = _evaluate_boundaries(windows, hysteresis)
            run_concurrently(
                batch.sparkSession,
                lambda: alerts.append_batch(_select_transitions(evaluated), batch_id),
                lambda: state_table.upsert(
                    _collect_last_windows(evaluated), FLIGHT_KEY, batch_id
                ),
            )

    scores = lake.live(QC_WINDOWED).tail().select(*WINDOW_KEY, "qc_score")
    alerts.declare(
        scores.select(*WINDOW_KEY, lit("").alias("transition"), "qc_score").schema
    )
    return job.each_batch(scores, process_batch)


def _flight_slice_window() -> WindowSpec:
    return slice_window_spec(FLIGHT_KEY).orderBy("window_start")


def _is_near_end(hysteresis: Hysteresis) -> Column:
    return lead("window_start", hysteresis.memory).over(_flight_slice_window()).isNull()


def _evaluate_slices(scores: DataFrame, hysteresis: Hysteresis) -> DataFrame:
    """Return the transitions within each slice, plus its boundary windows with a null slice ID.

    Boundary windows are the first and last few, and the first one with a non-null ``call``.
    """
    target_state = col("call")
    was_open = col("was_open")
    slice_columns = {
        "call": hysteresis.call(_flight_slice_window()),
        "near_start": row_number().over(_flight_slice_window()) <= hysteresis.memory,
        "near_end": _is_near_end(hysteresis),
    }
    is_boundary = (
        col("near_start")
        | col("near_end")
        | (target_state.isNotNull() & was_open.isNull())
    )
    return (
        scores.withColumn(SLICE_COL, time_slice_id(unix_millis("window_start")))
        .withColumns(slice_columns)
        .withColumn(
            "was_open", last_non_null_before(target_state, _flight_slice_window())
        )
        .filter(is_boundary | (target_state != was_open))
        .withColumn(SLICE_COL, when(~is_boundary, col(SLICE_COL)))
    )


def _evaluate_boundaries(windows: DataFrame, hysteresis: Hysteresis) -> DataFrame:
    """Fill in ``call`` and ``was_open``, and flag each flight's last windows as ``near_end``."""
    target_state = when(
        col("near_start"), hysteresis.call(_flight_slice_window())
    ).otherwise(col("call"))
    previous_state = last_non_null_before(
        coalesce("call", "was_open"), _flight_slice_window()
    )
    return windows.withColumn("call", target_state).withColumns(
        {
            "was_open": coalesce("was_open", previous_state, lit(False)),
            "near_end": col(SLICE_COL).isNull() & _is_near_end(hysteresis),
        }
    )


def _select_transitions(evaluated: DataFrame) -> DataFrame:
    transition = when(col("call"), "raised").otherwise("cleared").alias("transition")
    return evaluated.filter("call != was_open").select(
        *WINDOW_KEY, transition, "qc_score"
    )


def _collect_last_windows(evaluated: DataFrame) -> DataFrame:
    window_state = struct(
        "window_start", "qc_score", coalesce("call", "was_open").alias("was_open")
    )
    by_flight = evaluated.filter("near_end").groupBy("flight_id")
    return by_flight.agg(collect_list(window_state).alias("windows"))


def run_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's samples and return all resulting alert transitions."""
    return replay_and_read_table(
        spark, data_dir, with_upstream_scoring(start_quality_alerts), QUALITY_ALERTS
    )
