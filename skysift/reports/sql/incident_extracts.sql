WITH flagged AS (SELECT * FROM {{window_metrics}} WHERE emi_spike AND perf_anomaly),
incidents AS (
    SELECT a.*
    FROM flagged a
    ANTI JOIN flagged b
        ON b.flight_id IS NOT DISTINCT FROM a.flight_id AND b.window_ms = a.window_ms - 100
)
SELECT t.flight_id, window_start AS incident_start, timestamp - window_ms AS offset_ms,
       seq, roll, pitch, yaw, emi_noise
FROM incidents i
JOIN telemetry t
    ON t.flight_id IS NOT DISTINCT FROM i.flight_id
    AND timestamp >= window_ms - 1000 AND timestamp < window_ms + 1000
