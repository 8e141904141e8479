"""Monitor streaming query progress to report late rows and failures."""

import time
from collections.abc import Iterator, Sequence

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress


def poll_batch_reports(
    queries: Sequence[StreamingQuery], poll_seconds: float = 1.0
) -> Iterator[str]:
    """Yield a progress message for each non-empty micro-batch while all queries are active.

    The queries depend on each other, so when one ends, the rest are stopped and any error is raised.
    """
    last_batch_ids = dict.fromkeys((query.id for query in queries), -1)
    try:
        while queries:
            all_active = all(query.isActive for query in queries)
            for query in queries:
                for progress in query.recentProgress:
                    if (
                        progress.numInputRows
                        and progress.batchId > last_batch_ids[query.id]
                    ):
                        last_batch_ids[query.id] = progress.batchId
                        yield _format_batch_progress(progress)
            if not all_active:
                break
            time.sleep(poll_seconds)
        errors = [query.exception() for query in queries]
    finally:
        for query in queries:
            query.stop()
    for error in filter(None, errors):
        raise error


def _format_batch_progress(progress: StreamingQueryProgress) -> str:
    message = f"{progress.name}: batch {progress.batchId} took {progress.batchDuration / 1000:.1f} s"
    # Spark counts late rows after partial aggregation by window, so this is a lower bound.
    late_count = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    return (
        f"{message}, with at least {late_count} dropped as late"
        if late_count
        else message
    )
