"""Catch-up processing of the silver backlog after an outage, with a progress report."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, zeroifnull

from skysift.config import RULES, Rules
from skysift.functions.time import DAY_MS
from skysift.storage.lake import FEATURES, QC_WINDOWED, Lake
from skysift.streaming.backlog import Backlog
from skysift.streaming.gold import process_backlog
from skysift.streaming.job import CATCH_UP, Pace

_REPORT_SCHEMA = """
    step bigint, samples bigint, backlog bigint, qc_windows bigint, feature_windows bigint,
    score_sum bigint, anomalies bigint, open_windows bigint
"""


def catch_up(
    lake: Lake, step_ms: int = DAY_MS, pace: Pace = CATCH_UP, rules: Rules = RULES
) -> DataFrame:
    """Process new silver data into gold, one epoch-aligned time range per step.

    Each step is committed before the next begins, so a restart resumes at the next step. Returns
    a row for each step of this run: its sample count, the remaining backlog, metrics for the rows
    appended to the two window tables, and the number of windows still open.
    """
    backlog = Backlog(lake, step_ms)
    tables = [lake.live(QC_WINDOWED), lake.live(FEATURES)]
    CATCH_UP.wait(backlog.follow_silver(CATCH_UP))
    reader = lake.spark.read.schema("timestamp long")
    pending_counts = Counter(
        {step: reader.parquet(step.folder).count() for step in backlog.waiting()}
    )
    report_rows, last_batches = [], [table.last_batch() for table in tables]
    for step, (scoring_query, _) in process_backlog(backlog, pace, rules):
        scores, features = (
            table.appended_after(batch) for table, batch in zip(tables, last_batches)
        )
        last_batches = [table.last_batch() for table in tables]
        if step:
            step_metrics = scores.unionByName(features, allowMissingColumns=True).agg(
                count("qc_score"),
                count_if(isnull("qc_score")),
                zeroifnull(F.sum("qc_score")),
                count_if("perf_anomaly"),
            )
            open_windows = scoring_query.lastProgress.stateOperators[0].numRowsTotal
            sample_count = pending_counts.pop(step)
            report_rows.append(
                (
                    step.number,
                    sample_count,
                    pending_counts.total(),
                    *step_metrics.first(),
                    open_windows,
                )
            )
    return lake.spark.createDataFrame(report_rows, _REPORT_SCHEMA)
