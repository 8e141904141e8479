SELECT flight_id, timestamp, seq, epoch_ms(timestamp) AS ts,
       IF(timestamp IS NULL, NULL, seq - lag(seq) OVER flight) AS seq_gap,
       'autoloader' AS source
FROM telemetry
WINDOW flight AS (PARTITION BY flight_id, timestamp IS NULL ORDER BY timestamp, seq NULLS FIRST)
