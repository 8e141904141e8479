WITH arrivals AS (
    SELECT flight_id, timestamp,
           floor(timestamp / 100)::BIGINT * 100 AS window_ms,
           epoch_us(ingest_ts) // 86400000000 AS delivery
    FROM telemetry
    WHERE timestamp IS NOT NULL
), limits AS (
    SELECT delivery,
           max(max(timestamp)) OVER earlier - 2000 AS limit_ms
    FROM arrivals
    GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT flight_id,
       epoch_ms(window_ms) AS window_start,
       count(*) FILTER ((window_ms + 100 <= limit_ms) IS NOT TRUE) AS kept,
       count(*) - kept AS dropped
FROM arrivals JOIN limits USING (delivery)
GROUP BY flight_id, window_ms
