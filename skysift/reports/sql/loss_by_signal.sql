WITH steps AS (
    SELECT (floor(max(rssi) FILTER (isfinite(rssi)) / 5) * 5)::BIGINT AS rssi_band,
           max(emi_noise) FILTER (isfinite(emi_noise)) > 0.8 AS high_emi,
           lead(seq) OVER (PARTITION BY flight_id ORDER BY timestamp, seq) - seq AS step
    FROM telemetry
    WHERE flight_id IS NOT NULL AND timestamp IS NOT NULL AND seq IS NOT NULL
    GROUP BY flight_id, timestamp, seq
)
SELECT rssi_band, high_emi,
       count(*) AS steps,
       count(*) FILTER (step > 1) AS losses,
       losses / count(*) AS loss_share
FROM steps
WHERE step > 0
GROUP BY rssi_band, high_emi
