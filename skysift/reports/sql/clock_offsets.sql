WITH delays AS (
    SELECT flight_id,
           epoch_us(ingest_ts) // 1000 - timestamp AS delay,
           quantile_disc(delay, 0.5) OVER (PARTITION BY flight_id) AS median_delay_ms
    FROM telemetry
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT flight_id,
       count(*) AS samples,
       min(delay) AS min_delay_ms,
       median_delay_ms,
       count(*) FILTER (delay > median_delay_ms + 2000) AS stragglers,
       CASE WHEN median_delay_ms < -2000 THEN 'ahead'
            WHEN min(delay) > 2000 THEN 'behind' ELSE 'ok' END
           AS clock
FROM delays
GROUP BY flight_id, median_delay_ms
