SELECT flight_id,
       time_bucket(INTERVAL 100 MILLISECOND, epoch_ms(timestamp)) AS window_start,
       count(DISTINCT (timestamp, seq)) AS samples,
       (samples >= 10)::INT AS qc_missing_ok
FROM telemetry
WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND seq IS NOT NULL
GROUP BY flight_id, window_start
