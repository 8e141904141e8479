"""Bronze to silver: compute sequence gaps on a stream with out-of-order rows.

A row's gap is final only when no earlier row can still arrive, so rows are buffered for the allowed
lateness. Each micro-batch then uses the same time-sliced operator as a batch rebuild. A stateful
operator keyed by flight would instead send all rows of a high-volume flight to one task, and drop
rows that arrive behind the watermark.

Each flight's rows are emitted as its own event time advances. When a flight goes idle, its last
rows are flushed by the fleet-wide event time. That caps each sample's timestamp at its ingestion
time, so one fast clock cannot flush other flights early.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skysift.config import RULES, Rules
from skysift.functions.numeric import is_true
from skysift.functions.time import is_valid_epoch_ms
from skysift.operators.joins import null_safe_join
from skysift.operators.samples import filter_valid_time
from skysift.operators.sequence import (
    as_silver,
    fullest_slice,
    position,
    slice_ends,
    with_gap_from_ends,
)
from skysift.operators.timeline import SLICE_MS
from skysift.schema import FLIGHT_KEY, SAMPLE_KEY
from skysift.session import run_concurrently
from skysift.sources.feeds import CSV_FOLDER
from skysift.storage.lake import SILVER, Lake
from skysift.storage.scratch import cached
from skysift.streaming.job import CATCH_UP, TICK_COL, Pace, StreamJob
from skysift.streaming.replay import replay_and_read_table

# Each flight's last written position is stored by shard, so a batch can skip unrelated shards.
_NUM_SHARDS = 2**16


def start_silver(
    bronze: DataFrame,
    lake: Lake,
    pace: Pace = CATCH_UP,
    source_kind: str = CSV_FOLDER,
    rules: Rules = RULES,
) -> StreamingQuery:
    """Append every row of a bronze stream to the silver table.

    Gaps are tracked across batches, restarts and idle periods of any length. A row that arrives
    after later rows of its flight were written is kept with a null gap; a batch rebuild fixes it.
    """
    job = StreamJob(lake, SILVER, pace)
    input_df = bronze.unionByName(
        job.ticks(rules.lateness_ms), allowMissingColumns=True
    )
    schema_df = as_silver(bronze.withColumn("seq_gap", col("seq")), source_kind)
    lake.live(SILVER).declare(schema_df.schema)
    return job.each_batch(input_df, _SilverWriter(job, source_kind, rules.lateness_ms))


class _SilverWriter:
    """Writes each micro-batch to silver and saves state in the checkpoint directory.

    The state consists of the buffered rows and each flight's last written position.
    """

    def __init__(self, job: StreamJob, source_kind: str, lateness_ms: int):
        self._source_kind = source_kind
        self._lateness_ms = lateness_ms
        self._silver = job.lake.live(job.name)
        self._waiting = job.carried("waiting_rows")
        self._reached = job.carried("reached")
        self._ahead = job.carried("clocks_ahead")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._waiting.exists(before=batch_id):
            batch_df = batch_df.unionByName(
                self._waiting.read(batch_id), allowMissingColumns=True
            )
        samples = batch_df.filter(col(TICK_COL).isNull()).drop(TICK_COL)
        ingest_ms = (
            unix_millis("ingest_ts")
            if "ingest_ts" in samples.columns
            else _valid_timestamp()
        )
        capped_event_ms = coalesce(
            TICK_COL,
            when(_valid_timestamp() > ingest_ms, ingest_ms).otherwise(
                _valid_timestamp()
            ),
        )
        time_aggs = F.max(_valid_timestamp()).alias("clock"), F.max(
            capped_event_ms
        ).alias("believed")

        with cached(slice_ends(batch_df, *time_aggs)) as slice_bounds:
            batch_aggs = (
                F.max("believed"),
                F.max("clock"),
                fullest_slice(),
                collect_set(_shard_id()),
            )
            fleet_ms, max_event_ms, max_slice_rows, shards = slice_bounds.agg(
                *batch_aggs
            ).first()
            with_cutoff = self._limits(slice_bounds, fleet_ms, max_event_ms, batch_id)
            is_pending = is_true(_valid_timestamp() >= col("_wait_from"))

            def write_ready_rows() -> None:
                ready_df = with_cutoff(samples).filter(~is_pending).drop("_wait_from")
                gaps_df = with_gap_from_ends(
                    ready_df,
                    slice_bounds,
                    max_slice_rows,
                    self._known(shards, batch_id),
                )
                written_df = self._silver.append_batch(
                    as_silver(gaps_df, self._source_kind), batch_id
                )
                last_positions = with_cutoff(
                    slice_bounds.select("flight_id", "last.*")
                ).filter(~is_pending)
                # If a slice ends with buffered rows, look up its last written row in the output.
                recent_df = with_cutoff(written_df.select(*SAMPLE_KEY))
                recent_df = recent_df.filter(
                    col("timestamp") > col("_wait_from") - 2 * SLICE_MS
                )
                self._record_progress(last_positions.unionByName(recent_df), batch_id)

            def buffer_pending_rows() -> None:
                self._waiting.replace(
                    with_cutoff(samples).filter(is_pending).drop("_wait_from"), batch_id
                )

            run_concurrently(
                batch_df.sparkSession, write_ready_rows, buffer_pending_rows
            )

    def _limits(
        self,
        slice_bounds: DataFrame,
        fleet_ms: int | None,
        max_event_ms: int | None,
        batch_id: int,
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds ``_wait_from``, the cutoff from which rows are buffered."""
        if max_event_ms is None or max_event_ms < fleet_ms - self._lateness_ms:
            return lambda df: df.withColumn("_wait_from", lit(None).cast("long"))
        fleet_cutoff = lit(fleet_ms - self._lateness_ms).cast("long")
        if max_event_ms <= fleet_ms:
            return lambda df: df.withColumn("_wait_from", fleet_cutoff)
        flight_cutoff = (F.max("clock") - self._lateness_ms).alias("_wait_from")
        flights_ahead = (
            slice_bounds.filter(col("clock") > fleet_ms)
            .groupBy("flight_id")
            .agg(flight_cutoff)
        )
        self._ahead.replace(flights_ahead, batch_id)
        cutoffs_df = self._ahead.read()
        cutoff = coalesce("_wait_from", fleet_cutoff)
        return lambda df: null_safe_join(df, cutoffs_df, FLIGHT_KEY).withColumn(
            "_wait_from", cutoff
        )

    def _known(self, shards: list[int], batch_id: int) -> DataFrame | None:
        if not shards or not self._reached.exists(before=batch_id):
            return None
        shards_sql = ", ".join(map(str, shards))
        return (
            self._reached.read(batch_id)
            .filter(f"shard IN ({shards_sql})")
            .drop("shard")
        )

    def _record_progress(self, last_positions: DataFrame, batch_id: int) -> None:
        # A corrupt timestamp must not make the flight's subsequent rows appear late.
        flight_positions = (
            filter_valid_time(last_positions)
            .groupBy("flight_id")
            .agg(F.max(position()).alias("last"))
        )
        flight_positions = flight_positions.withColumn("shard", _shard_id())
        self._reached.upsert(flight_positions, ("shard", *FLIGHT_KEY), batch_id)


def _valid_timestamp() -> Column:
    return when(is_valid_epoch_ms("timestamp"), col("timestamp"))


def _shard_id() -> Column:
    return pmod(F.hash("flight_id"), lit(_NUM_SHARDS))


def run_stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset into silver and return each sample's key and derived columns."""
    silver = replay_and_read_table(spark, data_dir, start_silver, SILVER)
    return silver.select(*SAMPLE_KEY, "ts", "seq_gap", "source")
