WITH RECURSIVE series AS MATERIALIZED (
    SELECT flight_id,
           floor(timestamp / 100)::BIGINT * 100 AS window_ms,
           avg(emi_noise) AS emi_avg,
           row_number() OVER flight AS place,
           exp((lag(window_ms) OVER flight - window_ms) / 1000) AS keep
    FROM telemetry
    WHERE timestamp IS NOT NULL AND isfinite(emi_noise)
    GROUP BY flight_id, window_ms
    WINDOW flight AS (PARTITION BY flight_id ORDER BY window_ms)
), smoothed AS (
    SELECT *, emi_avg AS emi_smooth, false AS surge FROM series WHERE place = 1
    UNION ALL
    SELECT s.*, s.keep * p.emi_smooth + (1 - s.keep) * s.emi_avg, s.emi_avg - p.emi_smooth > 0.3
    FROM smoothed p
    JOIN series s ON s.flight_id IS NOT DISTINCT FROM p.flight_id AND s.place = p.place + 1
)
SELECT flight_id, epoch_ms(window_ms) AS window_start, emi_avg, emi_smooth, surge FROM smoothed
