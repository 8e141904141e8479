"""Late-data drop rates by watermark delay, for weighing completeness against scoring latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)

from skysift.config import RULES, Rules
from skysift.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    arrival_delay_ms,
    floor_epoch_ms,
)
from skysift.operators.joins import broadcast_if_small
from skysift.operators.samples import filter_valid_time
from skysift.operators.timeline import earlier
from skysift.sources.dataset import read_telemetry
from skysift.storage.scratch import materialize

ALLOWANCES_MS = (
    0,
    500,
    2 * SECOND_MS,
    10 * SECOND_MS,
    MINUTE_MS,
    15 * MINUTE_MS,
    HOUR_MS,
    DAY_MS,
)


def compute_lateness_tradeoff(
    samples: DataFrame,
    allowances_ms: Sequence[int] = ALLOWANCES_MS,
    batch_ms: int = SECOND_MS,
    max_lead_ms: int = 10 * SECOND_MS,
    rules: Rules = RULES,
) -> DataFrame:
    """Count the samples the gold streams would drop at each allowed lateness.

    Assumes one micro-batch every ``batch_ms``. ``dropped_if_limited`` is the count with
    ``max_lead_ms`` enforced, including samples rejected for being too far ahead of ingest time.
    """
    window_end = floor_epoch_ms("timestamp", rules.window_ms) + rules.window_ms
    arrivals = filter_valid_time(samples).groupBy(
        floor_epoch_ms(unix_millis("ingest_ts"), batch_ms).alias("batch"),
        window_end.alias("window_end"),
        (arrival_delay_ms() < -max_lead_ms).alias("ahead"),
    )
    arrivals = arrivals.agg(count("*").alias("rows"), F.max("timestamp").alias("clock"))
    arrivals = materialize(arrivals, "arrivals")

    def build_drop_counts(allowance_ms: int) -> Column:
        def count_rows_where(condition: Column) -> Column:
            return F.sum(when(condition, col("rows")).otherwise(0))

        window_close_ms = col("window_end") + allowance_ms
        is_dropped_if_limited = col("ahead") | (window_close_ms <= col("believed"))
        return struct(
            lit(allowance_ms).cast("long").alias("allowance_ms"),
            F.sum("rows").alias("samples"),
            count_rows_where(window_close_ms <= col("seen")).alias("dropped"),
            count_rows_where(is_dropped_if_limited).alias("dropped_if_limited"),
        )

    return (
        arrivals.join(
            broadcast_if_small(_compute_max_event_times(arrivals), "latest-clocks"),
            "batch",
        )
        .agg(array(*map(build_drop_counts, allowances_ms)).alias("outcomes"))
        .select(inline("outcomes"))
        .filter("samples > 0")
        .withColumn("dropped_share", col("dropped") / col("samples"))
    )


def _compute_max_event_times(arrivals: DataFrame) -> DataFrame:
    """Return the maximum event time observed before each batch.

    ``seen`` covers all samples, while ``believed`` excludes those flagged as ``ahead``.
    """
    event_times = {"seen": col("clock"), "believed": when(~col("ahead"), col("clock"))}
    batches = arrivals.groupBy(floor_epoch_ms("batch", HOUR_MS).alias("hour"), "batch")
    batches = batches.agg(
        *(F.max(expr).alias(name) for name, expr in event_times.items())
    )

    # Compute the running maximum in two stages: over one row per hour, then within each hour.
    prior_hours = earlier(Window.orderBy("hour"))
    prior_batches = earlier(Window.partitionBy("hour").orderBy("batch"))
    prior_maxes = [
        F.max(F.max(name)).over(prior_hours).alias(f"{name}_earlier")
        for name in event_times
    ]
    maxes = [
        greatest(F.max(n).over(prior_batches), f"{n}_earlier").alias(n)
        for n in event_times
    ]
    return batches.join(batches.groupBy("hour").agg(*prior_maxes), "hour").select(
        "batch", *maxes
    )


def run_lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many samples the gold streams would drop at each default allowed lateness."""
    return compute_lateness_tradeoff(read_telemetry(spark, data_dir))
