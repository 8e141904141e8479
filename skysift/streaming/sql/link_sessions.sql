WITH marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY flight_id ORDER BY timestamp) AS silence
    FROM telemetry
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (silence > 2000)
               OVER (PARTITION BY flight_id ORDER BY timestamp) AS contact
    FROM marked
)
SELECT flight_id, min(timestamp) AS first_ms, max(timestamp) AS last_ms, count(*) AS samples,
       min(rssi) FILTER (isfinite(rssi)) AS rssi_min,
       max(emi_noise) FILTER (isfinite(emi_noise)) AS emi_peak
FROM numbered
GROUP BY flight_id, contact
