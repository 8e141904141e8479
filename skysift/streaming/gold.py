"""Silver to gold: run the batch transforms with a watermark and append each finalized row once."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skysift.config import DATABASE, RULES, Rules
from skysift.operators.features import window_features
from skysift.operators.quality import score_windows, summarize_quality
from skysift.session import run_concurrently
from skysift.storage.catalog import qualified
from skysift.storage.lake import FEATURES, QC_SUMMARY, QC_WINDOWED, Lake
from skysift.streaming.backlog import Backlog, Step
from skysift.streaming.job import CATCH_UP, Pace, StreamJob
from skysift.streaming.replay import (
    StreamStarter,
    replay_telemetry,
    replay_and_read_table,
)

# The upstream query already controls the rate of steps, so the window queries use a short trigger.
_LOW_LATENCY_PACE = Pace(every="200 milliseconds")


def start_qc_windows(
    samples: DataFrame,
    lake: Lake,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    database: str | None = None,
) -> StreamingQuery:
    """Start a query that appends per-window quality scores to the ``qc_windowed`` table."""
    job = StreamJob(lake, QC_WINDOWED, pace)
    scores = score_windows(job.on_event_time(samples, rules), rules)
    return job.append_windows(scores, rules, database)


def start_features(
    samples: DataFrame,
    lake: Lake,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    database: str | None = None,
) -> StreamingQuery:
    """Start a query that appends jitter and interference features to the ``features`` table."""
    job = StreamJob(lake, FEATURES, pace)
    features = window_features(job.on_event_time(samples, rules), rules)
    return job.append_windows(features, rules, database)


def start_qc_summary(
    lake: Lake, pace: Pace = CATCH_UP, rules: Rules = RULES, database: str = DATABASE
) -> StreamingQuery:
    """Start a query that aggregates ``qc_windowed`` into catalog table ``qc_flight_summary``."""
    job = StreamJob(lake, QC_SUMMARY, pace)
    scores = lake.live(QC_WINDOWED).tail()
    scores = job.watermark(scores, "window_end", rules.summary_lateness_ms, rules)
    return job.append_windows(summarize_quality(scores, rules), rules, database)


def stream_windows(
    samples: DataFrame,
    lake: Lake,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    database: str | None = None,
) -> list[StreamingQuery]:
    """Run the quality and feature queries concurrently, blocking unless ``pace.every`` is set."""

    def run_query(start_query: Callable[..., StreamingQuery]) -> StreamingQuery:
        return pace.wait(start_query(samples, lake, pace, rules, database))

    return run_concurrently(
        lake.spark,
        partial(run_query, start_qc_windows),
        partial(run_query, start_features),
    )


def stream_gold(
    lake: Lake,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    database: str = DATABASE,
    step_ms: int | None = None,
) -> list[StreamingQuery]:
    """Stream the lake's silver table into the three gold catalog tables.

    State is limited to the windows of one step at a time, regardless of the silver backlog's size.
    """
    backlog = Backlog(lake, step_ms)
    if pace.every:
        window_queries = stream_windows(
            backlog.stream(), lake, _LOW_LATENCY_PACE, rules, database
        )
        _deliver_pending_steps(backlog, window_queries)
        queries = [
            backlog.follow_silver(
                pace, partial(_deliver_pending_steps, backlog, window_queries)
            ),
            *window_queries,
        ]
    else:
        queries = [CATCH_UP.wait(backlog.follow_silver(CATCH_UP))]
        queries += [
            query
            for _, step_queries in process_backlog(backlog, pace, rules, database)
            for query in step_queries
        ]
    return [*queries, pace.wait(start_qc_summary(lake, pace, rules, database))]


def process_backlog(
    backlog: Backlog,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    database: str | None = None,
) -> Iterator[tuple[Step | None, list[StreamingQuery]]]:
    """Run both window queries on each pending step, yielding ``(step, queries)`` once committed.

    ``pace`` applies only to the last run. The step is ``None`` for a run that recovers from an
    interruption, or when no steps are pending.
    """
    run_queries = partial(
        stream_windows, backlog.stream(), backlog.lake, rules=rules, database=database
    )
    steps = backlog.waiting()
    if backlog.was_interrupted() or not steps:
        yield None, run_queries(CATCH_UP if steps else pace)
    for step in steps:
        with backlog.delivering(step):
            queries = run_queries(pace if step is steps[-1] else CATCH_UP)
        yield step, queries


def _deliver_pending_steps(backlog: Backlog, running: list[StreamingQuery]) -> None:
    for step in backlog.waiting():
        with backlog.delivering(step):
            for query in running:
                # The first call can return after a batch that listed files before the delivery.
                query.processAllAvailable()
                query.processAllAvailable()
                if not query.isActive:
                    raise RuntimeError(f"{query.name} stopped in the middle of a step")


def with_upstream_scoring(
    start_downstream: Callable[[Lake, Pace], StreamingQuery],
) -> StreamStarter:
    """Return a starter that runs quality scoring before a query that reads ``qc_windowed``."""

    def start_queries(samples: DataFrame, lake: Lake, pace: Pace) -> StreamingQuery:
        pace.wait(start_qc_windows(samples, lake, pace))
        return start_downstream(lake, pace)

    return start_queries


def run_stream_qc_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the quality scores of its finalized windows."""
    return replay_and_read_table(spark, data_dir, start_qc_windows, QC_WINDOWED)


def run_stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the jitter and interference features of its finalized windows."""
    return replay_and_read_table(spark, data_dir, start_features, FEATURES)


def run_stream_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset through the scoring and summary queries and return the catalog table."""
    replay_telemetry(spark, data_dir).play(with_upstream_scoring(start_qc_summary))
    return spark.table(qualified(DATABASE, QC_SUMMARY))
