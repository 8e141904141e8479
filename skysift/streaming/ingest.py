"""Ingestion entry point: stream one source through bronze into silver."""

from pyspark.sql.streaming import StreamingQuery

from skysift.config import RULES, Rules
from skysift.sources.feeds import Source
from skysift.storage.lake import BRONZE, Lake
from skysift.streaming.bronze import stream_bronze
from skysift.streaming.job import CATCH_UP, Pace
from skysift.streaming.silver import start_silver


def ingest(
    source: Source, lake: Lake, pace: Pace = CATCH_UP, rules: Rules = RULES
) -> list[StreamingQuery]:
    """Stream a source into bronze, and the stored bronze table into silver.

    Each query has its own checkpoint, so a run without new input adds no rows.
    """
    bronze_query = stream_bronze(source, lake, pace)
    silver_query = pace.wait(
        start_silver(lake.live(BRONZE).tail(), lake, pace, source.kind, rules)
    )
    return [bronze_query, silver_query]
