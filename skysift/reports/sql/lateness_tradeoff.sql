WITH arrivals AS (
    SELECT timestamp,
           floor(timestamp / 100)::BIGINT * 100 + 100 AS window_end,
           epoch_us(ingest_ts) // 1000000 AS batch,
           timestamp - epoch_us(ingest_ts) // 1000 > 10000 AS ahead
    FROM telemetry
    WHERE timestamp IS NOT NULL
), judged AS (
    SELECT ahead,
           max(timestamp) OVER earlier - window_end AS behind,
           max(timestamp) FILTER (NOT ahead) OVER earlier - window_end AS behind_if_limited
    FROM arrivals
    WINDOW earlier AS (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT allowance_ms,
       count(*) AS samples,
       count(*) FILTER (behind >= allowance_ms) AS dropped,
       count(*) FILTER (ahead OR behind_if_limited >= allowance_ms) AS dropped_if_limited,
       dropped / samples AS dropped_share
FROM (
    SELECT *,
           unnest([0, 500, 2000, 10000, 60000, 900000, 3600000, 86400000])::BIGINT AS allowance_ms
    FROM judged
)
GROUP BY allowance_ms
