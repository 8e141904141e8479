WITH gaps AS (
    SELECT flight_id, seq - lag(seq) OVER (PARTITION BY flight_id ORDER BY timestamp, seq) AS gap
    FROM telemetry
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND seq IS NOT NULL
)
SELECT flight_id,
       count(*) AS received,
       count(*) FILTER (gap = 0) AS repeats,
       count(*) FILTER (gap < 0) AS resets,
       count(*) FILTER (gap > 1) AS loss_events,
       coalesce(sum(gap - 1) FILTER (gap > 1), 0)::BIGINT AS lost,
       coalesce(max(gap - 1) FILTER (gap > 1), 0) AS longest_loss,
       lost / (lost + received - repeats) AS loss_rate
FROM gaps
GROUP BY flight_id
