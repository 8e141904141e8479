"""End-to-end pipeline: source feed, bronze, silver, gold, catalog, compaction and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skysift.config import DATABASE, RULES, Rules
from skysift.plans.dashboard import build_flight_overview, publish_dashboard
from skysift.plans.rebuild import rebuild_gold, rebuild_silver
from skysift.sources.dataset import table_path
from skysift.sources.feeds import BROKER, CSV_FOLDER, Source
from skysift.storage.compaction import Compaction, compact_tables
from skysift.storage.lake import BRONZE, GOLD_TABLES, LAYER_TABLES, Lake
from skysift.streaming.gold import stream_gold
from skysift.streaming.ingest import ingest
from skysift.streaming.job import CATCH_UP, DRAIN, Pace


def feed_dashboard(
    source: Source,
    lake: Lake,
    pace: Pace = CATCH_UP,
    rules: Rules = RULES,
    database: str = DATABASE,
) -> list[StreamingQuery]:
    """Stream new source data through every layer and publish views over the live tables."""
    queries = ingest(source, lake, pace, rules) + stream_gold(
        lake, pace, rules, database
    )
    publish_dashboard({name: lake.live(name) for name in GOLD_TABLES}, lake, database)
    return queries


def compact_live_tables(lake: Lake) -> dict[str, Compaction]:
    """Compact the files that the streams have appended to each layer since the last compaction."""
    tables = {name: lake.live(name) for name in LAYER_TABLES}
    return compact_tables(
        {name: table for name, table in tables.items() if table.exists()}, lake
    )


def rebuild_from_bronze(
    lake: Lake,
    source_kind: str = CSV_FOLDER,
    rules: Rules = RULES,
    database: str = DATABASE,
) -> None:
    """Rebuild silver and gold from all of bronze, and point the views at the result.

    The rebuild includes late-arriving samples that the streams dropped.
    """
    silver = rebuild_silver(lake.live(BRONZE).read(), lake, source_kind)
    rebuild_gold(silver.read(), lake, rules)
    publish_dashboard({name: lake.table(name) for name in GOLD_TABLES}, lake, database)


def run_messages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on a dataset's recorded broker messages and return the flight overview."""
    source = Source(BROKER, table_path(data_dir, "broker_messages"))
    lake = Lake.scratch(spark, "dashboard")
    feed_dashboard(source, lake, DRAIN)
    compact_live_tables(lake)
    return build_flight_overview(spark)
