WITH points AS (
    SELECT flight_id, channel, timestamp, max(v) AS v
    FROM telemetry UNPIVOT (v FOR channel IN (ax, ay, az, gx, gy, gz, mx, my, mz))
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(v)
    GROUP BY ALL
), marked AS (
    SELECT *,
           (v = lag(v) OVER w AND timestamp - lag(timestamp) OVER w <= 1000) IS NOT TRUE AS starts
    FROM points
    WINDOW w AS (PARTITION BY flight_id, channel ORDER BY timestamp)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY flight_id, channel ORDER BY timestamp) AS run
    FROM marked
)
SELECT flight_id, channel, min(timestamp) AS first_ms, max(timestamp) AS last_ms,
       count(*) AS points, max(v) AS stuck_value
FROM numbered
GROUP BY flight_id, channel, run
HAVING count(*) >= 20
